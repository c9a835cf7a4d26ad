-- De-identified stays under the open secret.
WITH latest AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
known AS (
  SELECT patient_id, any_value(date_of_birth) AS born, any_value(zip_code) AS zip_code FROM patients GROUP BY patient_id),
shifted AS (
  SELECT *, (('0x' || substr(sha256('open:shift:' || patient_id), 1, 12))::BIGINT % 365 + 1)::INT AS back,
         year(admission_date) - year(born)
           - (month(admission_date) * 100 + day(admission_date) < month(born) * 100 + day(born))::INT AS years
  FROM latest JOIN known USING (patient_id))
SELECT sha256('open:patient:' || patient_id) AS patient_key, sha256('open:stay:' || admission_id) AS stay_key,
       admission_date - back AS admission_date, discharge_date - back AS discharge_date,
       CASE WHEN years >= 0 THEN least(years, 90) END AS age, substr(zip_code, 1, 3) AS zip3, icd10_code, ward_type,
       length_of_stay, discharge_disposition
FROM shifted LEFT JOIN wards USING (ward_id) LEFT JOIN diagnoses ON diagnosis_id = primary_diagnosis_id
