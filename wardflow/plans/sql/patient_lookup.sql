-- Joined ICU stay and patient rows of patient 44083.
SELECT s.row_id, s.subject_id, s.hadm_id, s.icustay_id, s.first_careunit, s.intime,
       p.row_id AS row_id_right, p.gender, p.dob
FROM icustays s JOIN patients p ON p.subject_id = s.subject_id
WHERE s.subject_id = 44083
