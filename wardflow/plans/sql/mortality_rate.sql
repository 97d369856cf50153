-- Distinct patients, patients with a death on any admission, and the ratio in percent.
WITH t AS (
  SELECT count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS patients,
         count(DISTINCT subject_id) FILTER (WHERE deathtime IS NOT NULL)
           + coalesce(max(CASE WHEN subject_id IS NULL AND deathtime IS NOT NULL THEN 1 ELSE 0 END), 0) AS deceased
  FROM admissions
)
SELECT CAST(coalesce(patients, 0) AS BIGINT) AS patients, CAST(deceased AS BIGINT) AS deceased,
       CASE WHEN coalesce(patients, 0) = 0 THEN NULL ELSE 100.0 * deceased / patients END AS mortality_pct
FROM t
