-- Chart rows and distinct patients per item (exact counts).
WITH c AS (SELECT DISTINCT row_id, itemid, subject_id FROM chart_events)
SELECT itemid, CAST(count(*) AS BIGINT) AS chart_rows, CAST(count(DISTINCT subject_id) AS BIGINT) AS patients_approx
FROM c GROUP BY itemid
