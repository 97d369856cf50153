-- Lab admission keys as text with nan for a missing key.
SELECT row_id, coalesce(CAST(hadm_id AS VARCHAR), 'nan') AS hadm_id FROM lab_events
