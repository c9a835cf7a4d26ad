-- Latest twenty stays (any term matches everything when the term is empty).
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
doc AS (SELECT DISTINCT ON (staff_id) staff_id, first_name || ' ' || last_name AS doctor_name FROM staff),
beds AS (SELECT w.ward_id, w.ward_name,
                sum(w.bed_capacity) OVER (ORDER BY w.ward_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS off,
                w.bed_capacity FROM wards w),
bed AS (SELECT CAST(coalesce(off, 0) + n AS BIGINT) AS bed_id,
               upper(substr(ward_name, 1, 3)) || '-' || lpad(CAST(n AS VARCHAR), 3, '0') AS bed_number
        FROM beds, range(1, greatest(bed_capacity, 0) + 1) t(n))
SELECT s.admission_id, s.patient_id, p.mrn, p.first_name || ' ' || p.last_name AS patient_name,
       CAST(floor((DATE '2025-12-31' - p.date_of_birth) / 365) AS INTEGER) AS age,
       s.admission_date, s.discharge_date, w.ward_name, bed.bed_number, d.diagnosis_name, doc.doctor_name
FROM s JOIN p ON p.patient_id = s.patient_id JOIN wards w ON w.ward_id = s.ward_id
JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
JOIN doc ON doc.staff_id = s.attending_doctor_id
LEFT JOIN bed ON bed.bed_id = s.bed_id
WHERE p.mrn LIKE '%%' OR lower(p.first_name || ' ' || p.last_name) LIKE '%%' OR lower(w.ward_name) LIKE '%%'
ORDER BY s.admission_date DESC NULLS LAST, s.admission_id DESC LIMIT 20
