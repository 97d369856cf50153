-- Categories, age and stay of the 24-hour first-admission cohort by outcome.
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
people AS (SELECT DISTINCT subject_id, gender, strptime(dob, '%Y-%m-%d %H:%M:%S') AS born FROM patients),
described AS (
  SELECT CAST(deathtime IS NOT NULL AS INTEGER) AS died, gender, admission_type, insurance, stay_hours,
         date_diff('second', born, admitted) / 86400.0 / 365.25 AS age
  FROM cohort LEFT JOIN people USING (subject_id)
),
levels AS (
  SELECT died, 'gender' AS characteristic, gender AS level FROM described
  UNION ALL SELECT died, 'admission_type', admission_type FROM described
  UNION ALL SELECT died, 'insurance', insurance FROM described
)
SELECT died, characteristic, level, count(*) AS admissions,
       100.0 * count(*) / (SELECT count(*) FROM described d WHERE d.died = levels.died) AS value
FROM levels GROUP BY died, characteristic, level
UNION ALL SELECT died, 'age', 'mean', count(age), avg(age) FROM described GROUP BY died
UNION ALL SELECT died, 'age', 'std_pop', count(age), stddev_pop(age) FROM described GROUP BY died
UNION ALL SELECT died, 'stay_hours', 'mean', count(stay_hours), avg(stay_hours) FROM described GROUP BY died
UNION ALL SELECT died, 'stay_hours', 'std_pop', count(stay_hours), stddev_pop(stay_hours) FROM described GROUP BY died
