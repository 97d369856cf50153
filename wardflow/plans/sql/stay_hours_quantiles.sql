-- Median, 90th and 99th percentile of stay hours per admission type at rank ceil(q * n).
WITH s AS (
  SELECT DISTINCT hadm_id, admission_type,
         date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS stay_hours
  FROM admissions
),
r AS (
  SELECT admission_type, stay_hours,
         row_number() OVER (PARTITION BY admission_type ORDER BY stay_hours) AS rk,
         count(*) OVER (PARTITION BY admission_type) AS n
  FROM s WHERE stay_hours IS NOT NULL
)
SELECT admission_type, CAST(max(n) AS BIGINT) AS admissions,
       max(stay_hours) FILTER (WHERE rk = greatest(ceil(0.5 * n), 1)) AS p50,
       max(stay_hours) FILTER (WHERE rk = greatest(ceil(0.9 * n), 1)) AS p90,
       max(stay_hours) FILTER (WHERE rk = greatest(ceil(0.99 * n), 1)) AS p99
FROM r GROUP BY admission_type
