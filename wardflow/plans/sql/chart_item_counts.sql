-- Rows, numeric rows and mean value per admission and listed vital-sign item.
WITH c AS (
  SELECT DISTINCT row_id, hadm_id, itemid, valuenum FROM chart_events
  WHERE itemid IN (211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232)
)
SELECT hadm_id, itemid, CAST(count(*) AS BIGINT) AS rows, CAST(count(valuenum) AS BIGINT) AS numeric_rows, avg(valuenum) AS mean_value
FROM c GROUP BY hadm_id, itemid
