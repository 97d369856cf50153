-- Per cohort admission: prescriptions, linked labs, listed chart rows and the join fan-out.
WITH adm AS (
  SELECT DISTINCT hadm_id, subject_id,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admittime,
         date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS stay_hours
  FROM admissions
),
cohort AS (
  SELECT * FROM adm
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) = 1
),
c AS (SELECT hadm_id FROM cohort WHERE stay_hours >= 24),
rx AS (SELECT hadm_id, count(DISTINCT row_id) AS n FROM prescriptions GROUP BY hadm_id),
labs AS (SELECT CAST(hadm_id AS BIGINT) AS hadm_id, count(DISTINCT row_id) AS n FROM lab_events
         WHERE hadm_id IS NOT NULL AND hadm_id <> 'nan' GROUP BY 1),
chart AS (SELECT hadm_id, count(DISTINCT row_id) AS n FROM chart_events
          WHERE itemid IN (211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232)
          GROUP BY hadm_id)
SELECT c.hadm_id,
       CAST(coalesce(rx.n, 0) AS BIGINT) AS prescriptions,
       CAST(coalesce(labs.n, 0) AS BIGINT) AS labs,
       CAST(coalesce(chart.n, 0) AS BIGINT) AS chart_rows,
       CAST(greatest(coalesce(rx.n, 0), 1) * greatest(coalesce(labs.n, 0), 1) AS BIGINT) AS enrichment_rows,
       CAST(greatest(coalesce(rx.n, 0), 1) * greatest(coalesce(labs.n, 0), 1) * greatest(coalesce(chart.n, 0), 1) AS BIGINT) AS full_record_rows
FROM c LEFT JOIN rx USING (hadm_id) LEFT JOIN labs USING (hadm_id) LEFT JOIN chart USING (hadm_id)
