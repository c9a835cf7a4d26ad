-- Every pair of a recent discharge and the same patient's return 1 to 30 days later.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL)
SELECT f.admission_id AS first_admission_id, r.admission_id AS return_admission_id, p.mrn,
       p.first_name || ' ' || p.last_name AS patient_name, d.diagnosis_name,
       f.admission_date AS first_admission_date, f.discharge_date AS first_discharge_date,
       r.admission_date AS return_admission_date,
       CAST(r.admission_date - f.discharge_date AS INTEGER) AS days_between,
       f.length_of_stay AS first_los, r.length_of_stay AS return_los
FROM s f JOIN s r ON r.patient_id = f.patient_id AND r.admission_id <> f.admission_id
  AND r.admission_date - f.discharge_date BETWEEN 1 AND 30
JOIN p ON p.patient_id = f.patient_id
JOIN diagnoses d ON d.diagnosis_id = f.primary_diagnosis_id
WHERE f.discharge_date >= DATE '2025-10-02' AND f.patient_id IS NOT NULL
