-- Distinct values of the lab event key columns, null counted as one value.
SELECT 'subject_id' AS column_name, CAST(count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM lab_events
UNION ALL
SELECT 'hadm_id', CAST(count(DISTINCT hadm_id) + max(CASE WHEN hadm_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM lab_events
UNION ALL
SELECT 'itemid', CAST(count(DISTINCT itemid) + max(CASE WHEN itemid IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM lab_events
