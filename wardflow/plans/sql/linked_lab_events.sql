-- Lab events carrying an admission id, kept as text.
SELECT row_id, hadm_id, itemid, valuenum FROM lab_events WHERE hadm_id IS NOT NULL AND hadm_id <> 'nan'
