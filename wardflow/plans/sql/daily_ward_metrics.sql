-- Daily ward pre-aggregate over gold stays and gold doses.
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
    WHERE o.patient_id = sa.patient_id AND o.discharge_date < sa.admission_date) pr ON true),
sd AS (
  SELECT mar_id, patient_id, admission_id, medication_id, prescribed_by_staff_id, administered_by_staff_id,
         scheduled_datetime, administered_datetime, trim(dosage) AS dosage, upper(trim(route)) AS route,
         upper(trim(status)) AS status, reason_if_not_given,
         coalesce(status = 'Given' AND administered_datetime IS NOT NULL
                  AND abs(datediff('minute', date_trunc('minute', scheduled_datetime),
                                   date_trunc('minute', administered_datetime))) <= 60, false) AS given_on_time,
         TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM doses WHERE scheduled_datetime IS NOT NULL AND status IN ('Given', 'Missed', 'Refused', 'Held')),
dd AS (SELECT admission_id, CAST(scheduled_datetime AS DATE) AS day, count(*) AS n,
              count(*) FILTER (WHERE upper(status) IS DISTINCT FROM 'GIVEN') AS e
       FROM sd GROUP BY 1, 2),
r AS (SELECT ga.*, w.bed_capacity, dd.n, dd.e FROM ga JOIN wards w ON w.ward_id = ga.ward_id
      LEFT JOIN dd ON dd.admission_id = ga.admission_id AND dd.day = ga.admission_date),
g AS (SELECT admission_date AS date, ward_id, count(DISTINCT patient_id) AS pats,
             count(*) FILTER (WHERE admission_date = DATE '2025-12-31') AS adm,
             count(*) FILTER (WHERE discharge_date = DATE '2025-12-31') AS dis,
             max(bed_capacity) AS cap, sum(length_of_stay) AS ls, count(length_of_stay) AS lc,
             coalesce(sum(n), 0) AS doses, coalesce(sum(e), 0) AS errs
      FROM r GROUP BY 1, 2)
SELECT date, ward_id, pats AS total_patients, adm AS total_admissions, dis AS total_discharges,
       ((20000 * pats + cap) // (2 * cap)) / 100 AS bed_occupancy_rate,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_length_of_stay,
       CAST(doses AS BIGINT) AS total_medication_doses, CAST(errs AS BIGINT) AS medication_error_count
FROM g
