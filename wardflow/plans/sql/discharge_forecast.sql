-- Stays due for discharge from T to T + 2 days, with patient, ward and diagnosis.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT patient_id, mrn, first_name, last_name FROM patients)
SELECT s.admission_id, p.mrn, p.first_name || ' ' || p.last_name AS patient_name, w.ward_name,
       s.admission_date, s.discharge_date, s.length_of_stay, d.diagnosis_name
FROM s JOIN p ON p.patient_id = s.patient_id
JOIN wards w ON w.ward_id = s.ward_id
JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
WHERE s.discharge_date BETWEEN DATE '2025-12-31' AND DATE '2026-01-02'
