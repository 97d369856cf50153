WITH stays AS (
    SELECT DISTINCT subject_id, hadm_id,
           strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admitted,
           strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS discharged
    FROM admissions
),
firsts AS (
    SELECT * FROM stays
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admitted NULLS FIRST, hadm_id) = 1
),
cohort AS (
    SELECT hadm_id FROM firsts WHERE discharged >= admitted + INTERVAL 24 HOUR
),
events AS (
    SELECT DISTINCT hadm_id, strptime(startdate, '%Y-%m-%d %H:%M:%S') AS event_time, 'prescription' AS source, row_id,
           drug AS code, NULL::DOUBLE AS value
    FROM prescriptions
    UNION ALL
    SELECT DISTINCT hadm_id::BIGINT, strptime(charttime, '%Y-%m-%d %H:%M:%S'), 'lab', row_id, itemid::VARCHAR, valuenum
    FROM lab_events WHERE hadm_id <> 'nan'
    UNION ALL
    SELECT DISTINCT hadm_id, charttime, 'chart', row_id, itemid::VARCHAR, valuenum
    FROM chart_events
    WHERE itemid IN (211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY event_time NULLS FIRST, source, row_id) - 1 AS place
    FROM events JOIN cohort USING (hadm_id)
)
SELECT hadm_id, coalesce(place // 100, 0) AS piece,
       coalesce(list([event_time::VARCHAR, source, row_id::VARCHAR, code, value::VARCHAR] ORDER BY place)
                FILTER (place IS NOT NULL), []) AS events
FROM cohort LEFT JOIN placed USING (hadm_id)
GROUP BY ALL
