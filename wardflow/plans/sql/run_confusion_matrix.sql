-- Count of every true and predicted label pair per model run.
WITH p AS (SELECT DISTINCT run_id, series_id, predicted FROM series_predictions),
t AS (SELECT series_id, CAST(label AS VARCHAR) AS label FROM vital_series UNION ALL SELECT series_id, label FROM utterances)
SELECT p.run_id, t.label, p.predicted, CAST(count(*) AS BIGINT) AS pairs
FROM p JOIN t USING (series_id) GROUP BY ALL
