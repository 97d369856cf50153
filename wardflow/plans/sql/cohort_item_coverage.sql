-- Events and covered cohort admissions of every dictionary item.
WITH stays AS (
  SELECT DISTINCT hadm_id, subject_id, admission_type, insurance, deathtime,
         strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admitted,
         date_diff('second', strptime(admittime, '%Y-%m-%d %H:%M:%S'), strptime(dischtime, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS stay_hours
  FROM admissions
),
firsts AS (
  SELECT * FROM stays QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admitted NULLS FIRST, hadm_id) = 1
),
cohort AS (SELECT * FROM firsts WHERE stay_hours >= 24),
recorded AS (
  SELECT DISTINCT 'chartevents' AS linksto, row_id, hadm_id, itemid, valuenum FROM chart_events
  UNION ALL
  SELECT DISTINCT 'labevents', row_id, TRY_CAST(hadm_id AS BIGINT), itemid, valuenum FROM lab_events
),
own AS (SELECT * FROM recorded WHERE hadm_id IN (SELECT hadm_id FROM cohort))
SELECT i.itemid, i.label, count(o.row_id) AS events, count(o.valuenum) AS numeric_events,
       count(DISTINCT CASE WHEN o.valuenum IS NOT NULL THEN o.hadm_id END) AS admissions,
       100.0 * count(DISTINCT CASE WHEN o.valuenum IS NOT NULL THEN o.hadm_id END)
         / nullif((SELECT count(*) FROM cohort), 0) AS coverage_pct
FROM d_items i LEFT JOIN own o ON o.itemid = i.itemid AND o.linksto = i.linksto
GROUP BY i.itemid, i.label
