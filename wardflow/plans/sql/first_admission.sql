-- Each patient's earliest admission (ties to the smaller hadm_id) with its stay in hours.
WITH adm AS (
  SELECT DISTINCT subject_id, hadm_id,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS dischtime,
         deathtime, diagnosis
  FROM admissions
)
SELECT subject_id, hadm_id, admittime, dischtime, deathtime, diagnosis,
       date_diff('second', admittime, dischtime) / 3600.0 AS stay_hours
FROM adm
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) = 1
