-- Admissions with a recorded death time.
SELECT DISTINCT hadm_id, subject_id, deathtime FROM admissions WHERE deathtime IS NOT NULL
