-- Count and share of admissions and patients with the diagnosis CARDIAC ARREST.
SELECT CAST(count(DISTINCT hadm_id) FILTER (WHERE diagnosis = 'CARDIAC ARREST') AS BIGINT) AS matching_admissions,
       CASE WHEN count(DISTINCT hadm_id) = 0 THEN NULL
            ELSE 100.0 * count(DISTINCT hadm_id) FILTER (WHERE diagnosis = 'CARDIAC ARREST') / count(DISTINCT hadm_id) END AS pct_admissions,
       CAST(count(DISTINCT subject_id) FILTER (WHERE diagnosis = 'CARDIAC ARREST') AS BIGINT) AS matching_patients,
       CASE WHEN count(DISTINCT subject_id) = 0 THEN NULL
            ELSE 100.0 * count(DISTINCT subject_id) FILTER (WHERE diagnosis = 'CARDIAC ARREST') / count(DISTINCT subject_id) END AS pct_patients
FROM admissions
