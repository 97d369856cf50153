WITH stays AS (
    SELECT DISTINCT subject_id, hadm_id, deathtime,
           strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admitted,
           strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS discharged
    FROM admissions
),
firsts AS (
    SELECT * FROM stays
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admitted NULLS FIRST, hadm_id) = 1
),
cohort AS (
    SELECT *, admitted + INTERVAL 24 HOUR AS until FROM firsts WHERE discharged >= admitted + INTERVAL 24 HOUR
),
readings AS (
    SELECT DISTINCT 'vitals' AS part, row_id, hadm_id, itemid, charttime, valuenum
    FROM chart_events
    WHERE coalesce(error, 0) = 0
      AND itemid IN (211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232)
    UNION ALL
    SELECT DISTINCT 'labs', row_id, hadm_id::BIGINT, itemid, strptime(charttime, '%Y-%m-%d %H:%M:%S'), valuenum
    FROM lab_events WHERE hadm_id <> 'nan'
),
items AS (
    SELECT part, hadm_id, itemid, min(valuenum) AS low, max(valuenum) AS high, arg_max(valuenum, (charttime, row_id)) AS last
    FROM readings JOIN cohort USING (hadm_id)
    WHERE valuenum IS NOT NULL AND charttime >= admitted AND charttime < until
    GROUP BY ALL
),
lists AS (
    SELECT hadm_id,
           list([itemid, low, high, last] ORDER BY itemid) FILTER (part = 'vitals') AS vitals,
           list([itemid, low, high, last] ORDER BY itemid) FILTER (part = 'labs') AS labs
    FROM items GROUP BY hadm_id
),
drugs AS (
    SELECT hadm_id, list(DISTINCT drug ORDER BY drug) AS drugs
    FROM prescriptions JOIN cohort USING (hadm_id)
    WHERE strptime(startdate, '%Y-%m-%d %H:%M:%S') < until
    GROUP BY hadm_id
)
SELECT hadm_id, (deathtime IS NOT NULL)::INT AS died,
       date_diff('second', strptime(dob, '%Y-%m-%d %H:%M:%S'), admitted) / 3600 / 24 / 365.25 AS age,
       gender, coalesce(vitals, []) AS vitals, coalesce(labs, []) AS labs, coalesce(drugs, []) AS drugs
FROM cohort LEFT JOIN patients USING (subject_id) LEFT JOIN lists USING (hadm_id) LEFT JOIN drugs USING (hadm_id)
