-- Admissions, patients and deceased patients at the three funnel stages.
WITH adm AS (
  SELECT DISTINCT hadm_id, subject_id, deathtime,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS stay_hours
  FROM admissions
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) AS rn FROM adm
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
long_firsts AS (SELECT * FROM firsts WHERE stay_hours >= 24),
stages AS (
  SELECT 'all' AS stage, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS patients,
         count(DISTINCT subject_id) FILTER (WHERE deathtime IS NOT NULL) AS deceased FROM adm
  UNION ALL
  SELECT 'first_admission', count(DISTINCT hadm_id), count(DISTINCT subject_id),
         count(DISTINCT subject_id) FILTER (WHERE deathtime IS NOT NULL) FROM firsts
  UNION ALL
  SELECT 'first_admission_24h', count(DISTINCT hadm_id), count(DISTINCT subject_id),
         count(DISTINCT subject_id) FILTER (WHERE deathtime IS NOT NULL) FROM long_firsts
)
SELECT stage, CAST(admissions AS BIGINT) AS admissions, CAST(patients AS BIGINT) AS patients,
       CAST(deceased AS BIGINT) AS deceased,
       CASE WHEN patients = 0 THEN NULL ELSE 100.0 * deceased / patients END AS mortality_pct
FROM stages
