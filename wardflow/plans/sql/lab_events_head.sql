-- The first five admission-linked lab events by row id, with the admission id as an integer.
SELECT row_id, CAST(hadm_id AS BIGINT) AS hadm_id, itemid, valuenum
FROM lab_events WHERE hadm_id IS NOT NULL AND hadm_id <> 'nan'
ORDER BY row_id LIMIT 5
