-- Steps, non-null count, mean and population deviation per vital-sign series and channel.
WITH s AS (
  SELECT series_id, n_steps, coalesce(sum(n_steps) OVER (ORDER BY series_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM vital_series
),
r AS (SELECT *, row_number() OVER (ORDER BY row_pos) - 1 AS pos FROM vital_rows),
w AS (
  SELECT s.series_id, CAST(r.pos - s.start AS INTEGER) AS t, r.heart_rate, r.respiration_rate, r.spo2, r.blood_pressure, r.rr_interval
  FROM r JOIN s ON r.pos >= s.start AND r.pos < s.start + s.n_steps
),
p AS (
  SELECT series_id, 'heart_rate' AS channel, t, heart_rate AS value FROM w
  UNION ALL
  SELECT series_id, 'respiration_rate' AS channel, t, respiration_rate AS value FROM w
  UNION ALL
  SELECT series_id, 'spo2' AS channel, t, spo2 AS value FROM w
  UNION ALL
  SELECT series_id, 'blood_pressure' AS channel, t, blood_pressure AS value FROM w
  UNION ALL
  SELECT series_id, 'rr_interval' AS channel, t, rr_interval AS value FROM w
)
SELECT series_id, channel, CAST(count(*) AS INTEGER) AS steps, CAST(count(value) AS BIGINT) AS n,
       avg(value) AS mean, stddev_pop(value) AS std_pop
FROM p GROUP BY series_id, channel
