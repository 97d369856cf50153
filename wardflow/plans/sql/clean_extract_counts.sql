-- Rows written and null keys turned into nan per cleaned extract.
SELECT 'admissions' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE hadm_id IS NULL) + count(*) FILTER (WHERE subject_id IS NULL) AS BIGINT) AS nan_keys FROM admissions
UNION ALL SELECT 'prescriptions', count(*), count(*) FILTER (WHERE hadm_id IS NULL) FROM prescriptions
UNION ALL SELECT 'lab_events', count(*), count(*) FILTER (WHERE hadm_id IS NULL) FROM lab_events
UNION ALL SELECT 'chart_events', count(*), count(*) FILTER (WHERE hadm_id IS NULL) FROM chart_events
UNION ALL SELECT 'patients', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM patients
