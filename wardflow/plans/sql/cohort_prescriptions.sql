-- The 24-hour first-admission cohort left-joined to its prescriptions.
WITH adm AS (
  SELECT DISTINCT hadm_id, subject_id,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS stay_hours
  FROM admissions
),
cohort AS (
  SELECT * FROM adm
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) = 1
),
rx AS (
  SELECT DISTINCT row_id AS rx_row_id, hadm_id, drug,
         CASE WHEN regexp_full_match(gsn, '[0-9]+') THEN TRY_CAST(gsn AS BIGINT) END AS gsn
  FROM prescriptions
)
SELECT c.hadm_id, c.subject_id, c.stay_hours, rx.rx_row_id, rx.drug, rx.gsn
FROM cohort c LEFT JOIN rx ON rx.hadm_id = c.hadm_id
WHERE c.stay_hours >= 24
