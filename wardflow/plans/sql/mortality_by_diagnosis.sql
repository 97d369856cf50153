-- Admissions, patients and mortality per exact diagnosis text.
SELECT diagnosis,
       CAST(count(DISTINCT hadm_id) AS BIGINT) AS admissions,
       CAST(count(DISTINCT subject_id) AS BIGINT) AS patients,
       CAST(count(DISTINCT subject_id) FILTER (WHERE deathtime IS NOT NULL) AS BIGINT) AS deceased,
       100.0 * count(DISTINCT subject_id) FILTER (WHERE deathtime IS NOT NULL) / count(DISTINCT subject_id) AS mortality_pct
FROM admissions
GROUP BY diagnosis
