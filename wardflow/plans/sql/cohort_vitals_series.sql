WITH stays AS (
    SELECT subject_id, hadm_id, deathtime,
           strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admitted,
           strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS discharged
    FROM admissions
),
firsts AS (
    SELECT * FROM stays
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admitted NULLS FIRST, hadm_id) = 1
),
cohort AS (
    SELECT hadm_id, admitted, (deathtime IS NOT NULL)::INT AS died
    FROM firsts
    WHERE discharged >= admitted + INTERVAL 24 HOUR
),
grid AS (
    SELECT hadm_id, admitted, died, itemid, t::INT AS t
    FROM cohort,
         unnest([211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232]) AS i(itemid),
         range(24) AS h(t)
),
readings AS (
    SELECT DISTINCT row_id, hadm_id, itemid, charttime, valuenum
    FROM chart_events
    WHERE valuenum IS NOT NULL AND coalesce(error, 0) = 0
)
SELECT g.hadm_id, g.itemid::BIGINT AS itemid, g.t, count(r.valuenum) AS readings, avg(r.valuenum) AS value, any_value(g.died) AS died
FROM grid g
LEFT JOIN readings r
       ON r.hadm_id = g.hadm_id AND r.itemid = g.itemid
      AND r.charttime >= g.admitted + to_hours(g.t) AND r.charttime < g.admitted + to_hours(g.t + 1)
GROUP BY g.hadm_id, g.itemid, g.t
