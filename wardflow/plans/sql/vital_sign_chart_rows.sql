-- Chart events of the listed vital-sign items, once per row_id.
SELECT DISTINCT row_id, hadm_id, itemid, charttime, valuenum FROM chart_events
WHERE itemid IN (211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232)
