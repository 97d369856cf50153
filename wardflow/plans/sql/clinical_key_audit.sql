WITH refs AS (
    SELECT 'admissions.subject_id' AS link, hadm_id AS id, subject_id, subject_id::VARCHAR AS key FROM admissions
    UNION ALL SELECT 'icustays.subject_id', row_id, subject_id, subject_id::VARCHAR FROM icustays
    UNION ALL SELECT 'icustays.hadm_id', row_id, subject_id, hadm_id::VARCHAR FROM icustays
    UNION ALL SELECT 'prescriptions.hadm_id', row_id, subject_id, hadm_id::VARCHAR FROM prescriptions
    UNION ALL SELECT 'lab_events.hadm_id', row_id, subject_id, hadm_id FROM lab_events
    UNION ALL SELECT 'chart_events.hadm_id', row_id, subject_id, hadm_id::VARCHAR FROM chart_events
),
targets AS (
    SELECT 'subject_id' AS kind, subject_id AS target, subject_id AS owner FROM patients
    UNION SELECT 'hadm_id', hadm_id, subject_id FROM admissions
),
once AS (
    SELECT link, id, any_value(subject_id) AS subject_id, any_value(key) AS key, count(*) AS stored FROM refs GROUP BY link, id
)
SELECT link, sum(stored)::BIGINT AS stored, (sum(stored) - count(*))::BIGINT AS copies,
       count(*) FILTER (key IS NULL OR key = 'nan') AS missing,
       count(*) FILTER (key <> 'nan' AND target IS NULL) AS orphans,
       count(*) FILTER (target IS NOT NULL AND owner IS DISTINCT FROM subject_id) AS wrong_patient
FROM once
LEFT JOIN targets ON kind = split_part(link, '.', 2) AND regexp_full_match(key, '[0-9]+') AND target = TRY_CAST(key AS BIGINT)
GROUP BY link
