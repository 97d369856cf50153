-- Distinct patients with at least one admission that records a death.
SELECT DISTINCT subject_id FROM admissions WHERE deathtime IS NOT NULL
