-- Scored, correct and accuracy per model run.
WITH p AS (SELECT DISTINCT run_id, series_id, predicted FROM series_predictions),
t AS (SELECT series_id, CAST(label AS VARCHAR) AS label FROM vital_series UNION ALL SELECT series_id, label FROM utterances),
x AS (SELECT p.run_id, t.label, p.predicted FROM p JOIN t USING (series_id))
SELECT run_id, CAST(count(*) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE predicted = label) AS BIGINT) AS correct,
       count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
FROM x GROUP BY run_id
