-- Gold stays with the recomputed readmission gap and calendar key.
WITH sa AS (
  SELECT admission_id, patient_id, ward_id, bed_id, admission_date, admission_datetime, discharge_date,
         discharge_datetime, upper(trim(admission_type)) AS admission_type, chief_complaint, primary_diagnosis_id,
         secondary_diagnosis_ids, attending_doctor_id, length_of_stay, is_readmission,
         readmission_days_since_discharge, discharge_disposition,
         CAST(round(CAST(total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(12, 2)) AS total_charges,
         TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM admissions
  WHERE admission_date IS NOT NULL AND admission_datetime IS NOT NULL
    AND discharge_datetime >= admission_datetime AND length_of_stay >= 0),
ga AS (
  SELECT sa.admission_id, sa.patient_id, sa.ward_id, sa.bed_id, sa.admission_date, sa.admission_datetime,
         sa.discharge_date, sa.discharge_datetime, sa.admission_type, sa.chief_complaint, sa.primary_diagnosis_id,
         sa.secondary_diagnosis_ids, sa.attending_doctor_id, sa.length_of_stay,
         coalesce(sa.admission_date - pr.prior <= 30, false) AS is_readmission,
         CAST(sa.admission_date - pr.prior AS INTEGER) AS readmission_days_since_discharge,
         sa.discharge_disposition, sa.total_charges,
         CASE WHEN sa.admission_date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'
              THEN CAST(sa.admission_date - DATE '2020-01-01' + 1 AS BIGINT) END AS admission_date_id,
         TIMESTAMP '2026-01-01 00:00:00' AS created_at
  FROM sa LEFT JOIN LATERAL (
    SELECT max(o.discharge_date) AS prior FROM sa o
    WHERE o.patient_id = sa.patient_id AND o.discharge_date < sa.admission_date) pr ON true)
SELECT * FROM ga
