-- Admissions as read back from their CSV copy, as text.
SELECT CAST(row_id AS VARCHAR) AS row_id, CAST(hadm_id AS VARCHAR) AS hadm_id, admittime, diagnosis FROM admissions
