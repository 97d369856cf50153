WITH stays AS (
    SELECT DISTINCT subject_id, hadm_id, admission_type,
           strptime(admittime, '%Y-%m-%d %H:%M:%S') AS admitted,
           strptime(dischtime, '%Y-%m-%d %H:%M:%S') AS discharged,
           strptime(deathtime, '%Y-%m-%d %H:%M:%S') AS died
    FROM admissions
),
firsts AS (
    SELECT * FROM stays
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admitted NULLS FIRST, hadm_id) = 1
),
observed AS (
    SELECT admission_type, died IS NOT NULL AS dead,
           date_diff('second', admitted, coalesce(died, discharged)) AS seconds
    FROM firsts
    WHERE discharged >= admitted + INTERVAL 24 HOUR
),
deaths AS (
    SELECT admission_type, seconds, count(*) AS deaths FROM observed WHERE dead GROUP BY ALL
),
risks AS (
    SELECT d.admission_type, d.seconds, count(*) AS at_risk, any_value(d.deaths) AS deaths
    FROM deaths d
    JOIN observed o ON o.admission_type = d.admission_type AND o.seconds >= d.seconds
    GROUP BY d.admission_type, d.seconds
)
SELECT admission_type, seconds, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY admission_type ORDER BY seconds) AS survival
FROM risks
