-- Stays whose gold row appears, changes or disappears when the records written from 2025-07-01 on are loaded.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) AS n_all,
         row_number() OVER (PARTITION BY admission_id, created_at < TIMESTAMP '2025-07-01' ORDER BY created_at DESC) AS n_old
  FROM admissions
), kept AS (
  SELECT 'before' AS side, * FROM versions WHERE created_at < TIMESTAMP '2025-07-01' AND n_old = 1
  UNION ALL SELECT 'after', * FROM versions WHERE n_all = 1
), silver AS (
  SELECT side, admission_id, patient_id, ward_id, bed_id, admission_date, admission_datetime, discharge_date, discharge_datetime,
         upper(trim(admission_type)) AS admission_type, chief_complaint, primary_diagnosis_id, secondary_diagnosis_ids, attending_doctor_id,
         length_of_stay, discharge_disposition, CAST(round(CAST(total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(12, 2)) AS total_charges
  FROM kept
  WHERE admission_date IS NOT NULL AND admission_datetime IS NOT NULL AND discharge_datetime >= admission_datetime AND length_of_stay >= 0
), gold AS (
  SELECT s.*, CAST(s.admission_date - p.prior AS INTEGER) AS gap
  FROM silver s LEFT JOIN LATERAL (SELECT max(o.discharge_date) AS prior FROM silver o
    WHERE o.side = s.side AND o.patient_id = s.patient_id AND o.discharge_date < s.admission_date) p ON true
)
SELECT coalesce(a.admission_id, b.admission_id) AS admission_id,
       CASE WHEN b.admission_id IS NULL THEN 'new' WHEN a.admission_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN a.admission_id IS NOT NULL THEN coalesce(a.gap <= 30, false) END AS is_readmission,
       a.gap AS readmission_days_since_discharge, a.total_charges
FROM (SELECT * EXCLUDE side FROM gold WHERE side = 'after') a
FULL JOIN (SELECT * EXCLUDE side FROM gold WHERE side = 'before') b ON a.admission_id = b.admission_id
WHERE a IS DISTINCT FROM b
