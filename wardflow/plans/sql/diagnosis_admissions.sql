-- Admissions whose diagnosis is exactly CARDIAC ARREST.
SELECT DISTINCT hadm_id, subject_id, diagnosis FROM admissions WHERE diagnosis = 'CARDIAC ARREST'
