-- Signed stay of every admission as an interval.
WITH adm AS (
  SELECT DISTINCT hadm_id,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS dischtime
  FROM admissions
)
SELECT hadm_id, admittime, dischtime, dischtime - admittime AS stay FROM adm
