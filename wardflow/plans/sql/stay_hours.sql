-- Length of stay of every admission as an interval and in hours.
WITH adm AS (
  SELECT DISTINCT hadm_id, subject_id,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS dischtime
  FROM admissions
)
SELECT hadm_id, subject_id, admittime, dischtime, dischtime - admittime AS stay,
       date_diff('second', admittime, dischtime) / 3600.0 AS stay_hours
FROM adm
