-- Chart events not marked in error, once per row_id.
SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, storetime, valuenum
FROM chart_events WHERE coalesce(error, 0) <> 1
