-- Admissions counted once, ordered by patient and then admit time, nulls first.
SELECT subject_id, strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime, hadm_id, admission_type
FROM (SELECT DISTINCT subject_id, admittime, hadm_id, admission_type FROM admissions)
ORDER BY subject_id NULLS FIRST, admittime NULLS FIRST
