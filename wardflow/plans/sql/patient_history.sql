-- Ten latest stays of each patient discharged before the report date.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT * FROM (
  SELECT s.patient_id,
         CAST(row_number() OVER (PARTITION BY s.patient_id ORDER BY s.admission_date DESC NULLS LAST,
                                 s.admission_id DESC) AS INTEGER) AS rank,
         s.admission_id, s.admission_date, s.discharge_date, s.length_of_stay, s.admission_type,
         w.ward_name, d.diagnosis_name, s.discharge_disposition
  FROM s JOIN wards w ON w.ward_id = s.ward_id JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
  WHERE s.patient_id IS NOT NULL AND s.discharge_date < DATE '2025-12-31')
WHERE rank <= 10
