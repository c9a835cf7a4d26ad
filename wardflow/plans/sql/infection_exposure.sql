-- Infectious stays of other patients that shared a stay's ward at the same time, and since when.
WITH latest AS (
  SELECT admission_id, patient_id, ward_id, admission_datetime AS came, coalesce(discharge_datetime, TIMESTAMP '9999-12-31') AS went, primary_diagnosis_id
  FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) AS n FROM admissions)
  WHERE n = 1 AND patient_id IS NOT NULL AND admission_datetime IS NOT NULL AND ward_id IN (SELECT ward_id FROM wards)
), stays AS (SELECT * FROM latest WHERE went > came)
SELECT s.admission_id, s.patient_id, s.ward_id, count(*) AS contacts, min(greatest(s.came, i.came)) AS first_contact
FROM stays s
JOIN (SELECT * FROM stays WHERE primary_diagnosis_id IN (SELECT diagnosis_id FROM diagnoses WHERE category = 'Infectious')) i
  ON i.ward_id = s.ward_id AND i.patient_id <> s.patient_id AND i.came < s.went AND i.went > s.came
GROUP BY ALL
