-- Admissions whose stay lasts at least 24 hours.
SELECT DISTINCT hadm_id, subject_id,
       date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS stay_hours
FROM admissions
WHERE date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) >= 24 * 3600
