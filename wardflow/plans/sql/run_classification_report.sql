-- Precision, recall, F1 and support per class plus accuracy, macro and weighted rows per model run.
WITH p AS (SELECT DISTINCT run_id, series_id, predicted FROM series_predictions),
t AS (SELECT series_id, CAST(label AS VARCHAR) AS label FROM vital_series UNION ALL SELECT series_id, label FROM utterances),
x AS (SELECT p.run_id, t.label, p.predicted FROM p JOIN t USING (series_id)),
classes AS (SELECT DISTINCT run_id, label AS cls FROM x UNION SELECT DISTINCT run_id, predicted FROM x WHERE predicted IS NOT NULL),
c AS (
  SELECT k.run_id, k.cls,
         (SELECT count(*) FROM x WHERE x.run_id = k.run_id AND x.label = k.cls) AS support,
         (SELECT count(*) FROM x WHERE x.run_id = k.run_id AND x.predicted = k.cls) AS npred,
         (SELECT count(*) FROM x WHERE x.run_id = k.run_id AND x.label = k.cls AND x.predicted = k.cls) AS tp
  FROM classes k
),
m AS (
  SELECT run_id, cls, support,
         CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, tp
  FROM c
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT run_id, sum(support) AS n, sum(tp) AS tp FROM f GROUP BY run_id)
SELECT run_id, cls AS row_label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, tp / n, CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT f.run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(any_value(tot.n) AS BIGINT) FROM f JOIN tot USING (run_id) GROUP BY f.run_id
UNION ALL
SELECT f.run_id, 'weighted avg', sum(precision * support) / any_value(tot.n), sum(recall * support) / any_value(tot.n),
       sum(f1 * support) / any_value(tot.n), CAST(any_value(tot.n) AS BIGINT)
FROM f JOIN tot USING (run_id) GROUP BY f.run_id
