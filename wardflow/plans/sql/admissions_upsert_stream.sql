-- Final stay table of the upsert stream: the latest version of every stay.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT admission_id, patient_id, ward_id, discharge_date, length_of_stay, total_charges, created_at FROM s
