-- Rows of each clinical table as stored.
SELECT 'admissions' AS table_name, count(*) AS row_count FROM admissions
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'icustays', count(*) FROM icustays
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'lab_events', count(*) FROM lab_events
UNION ALL SELECT 'chart_events', count(*) FROM chart_events
