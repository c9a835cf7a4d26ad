-- Patient card: demographics and the latest stay with ward, bed, diagnosis and doctor.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
doc AS (SELECT DISTINCT ON (staff_id) staff_id, first_name || ' ' || last_name AS doctor_name FROM staff),
beds AS (SELECT w.ward_id, w.ward_name,
                sum(greatest(w.bed_capacity, 0)) OVER (ORDER BY w.ward_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS off,
                w.bed_capacity FROM wards w),
bed AS (SELECT CAST(coalesce(off, 0) + n AS BIGINT) AS bed_id, ward_id,
               upper(substr(ward_name, 1, 3)) || '-' || lpad(CAST(n AS VARCHAR), 3, '0') AS bed_number,
               ward_name
        FROM beds, range(1, greatest(bed_capacity, 0) + 1) t(n)),
c AS (SELECT s.*, w.ward_name, bed.bed_number, d.diagnosis_name, d.severity_level, doc.doctor_name,
             row_number() OVER (PARTITION BY s.patient_id ORDER BY s.admission_date DESC NULLS LAST,
                                s.admission_id DESC) AS rk
      FROM s JOIN wards w ON w.ward_id = s.ward_id JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
      JOIN doc ON doc.staff_id = s.attending_doctor_id LEFT JOIN bed ON bed.bed_id = s.bed_id
      WHERE s.patient_id IS NOT NULL)
SELECT p.patient_id, p.mrn, p.first_name, p.last_name, p.date_of_birth, p.gender, p.blood_type,
       p.insurance_provider, CAST(floor((DATE '2025-12-31' - p.date_of_birth) / 365) AS INTEGER) AS age,
       c.admission_id, c.admission_date, c.discharge_date, c.ward_name, c.bed_number, c.diagnosis_name,
       c.severity_level, c.doctor_name,
       CAST(coalesce(c.discharge_date, DATE '2025-12-31') - c.admission_date AS INTEGER) AS los_days
FROM c JOIN p ON p.patient_id = c.patient_id WHERE c.rk = 1
