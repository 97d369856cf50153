-- Lab events carrying an admission id, cast to a 64-bit integer.
SELECT row_id, CAST(hadm_id AS BIGINT) AS hadm_id, itemid, valuenum FROM lab_events WHERE hadm_id IS NOT NULL AND hadm_id <> 'nan'
