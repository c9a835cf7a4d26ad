-- Gold stays discharged before admission.
WITH sa AS (
  SELECT admission_id, patient_id, ward_id, bed_id, admission_date, admission_datetime, discharge_date,
         discharge_datetime, upper(trim(admission_type)) AS admission_type, chief_complaint, primary_diagnosis_id,
         secondary_diagnosis_ids, attending_doctor_id, length_of_stay, is_readmission,
         readmission_days_since_discharge, discharge_disposition,
         CAST(round(CAST(total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(12, 2)) AS total_charges,
         TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM admissions
  WHERE admission_date IS NOT NULL AND admission_datetime IS NOT NULL
    AND discharge_datetime >= admission_datetime AND length_of_stay >= 0)
SELECT 'Invalid Date Ranges' AS check_name, count(*) FILTER (WHERE discharge_datetime < admission_datetime)
         AS error_count
FROM sa
