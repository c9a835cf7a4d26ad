-- Ten most frequent primary diagnoses over the latest 180 days of admissions.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT d.diagnosis_name, d.category, count(*) AS admissions
FROM s JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
WHERE s.admission_date >= (SELECT max(admission_date) FROM s) - INTERVAL 180 DAY
GROUP BY 1, 2 ORDER BY admissions DESC, diagnosis_name, category LIMIT 10
