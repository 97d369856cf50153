-- Fifty admissions: the first by MD5 of "42:<hadm_id>".
SELECT hadm_id, subject_id FROM (SELECT DISTINCT hadm_id, subject_id FROM admissions)
ORDER BY md5('42:' || CAST(hadm_id AS VARCHAR)), hadm_id LIMIT 50
