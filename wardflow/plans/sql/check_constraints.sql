-- Violations of declared primary, unique and foreign keys.
WITH beds AS (SELECT sum(greatest(bed_capacity, 0)) AS n FROM wards),
pk AS (
  SELECT 'wards' AS t, 'ward_id' AS c, count(*) - count(DISTINCT ward_id) AS v FROM wards
  UNION ALL SELECT 'diagnoses', 'diagnosis_id', count(*) - count(DISTINCT diagnosis_id) FROM diagnoses
  UNION ALL SELECT 'medications', 'medication_id', count(*) - count(DISTINCT medication_id) FROM medications
  UNION ALL SELECT 'procedure_catalog', 'procedure_id', count(*) - count(DISTINCT procedure_id) FROM procedure_catalog
  UNION ALL SELECT 'staff', 'staff_id', count(*) - count(DISTINCT staff_id) FROM staff
  UNION ALL SELECT 'patients', 'patient_id', count(*) - count(DISTINCT patient_id) FROM patients
  UNION ALL SELECT 'admissions', 'admission_id', count(*) - count(DISTINCT admission_id) FROM admissions
  UNION ALL SELECT 'doses', 'mar_id', count(*) - count(DISTINCT mar_id) FROM doses
  UNION ALL SELECT 'vitals', 'vital_id', count(*) - count(DISTINCT vital_id) FROM vitals
  UNION ALL SELECT 'activities', 'activity_id', count(*) - count(DISTINCT activity_id) FROM activities
  UNION ALL SELECT 'procedures', 'procedure_event_id', count(*) - count(DISTINCT procedure_event_id) FROM procedures),
fk AS (
  SELECT 'admissions' AS t, 'patient_id' AS c, count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS v FROM admissions
  UNION ALL SELECT 'admissions', 'ward_id', count(*) FILTER (WHERE ward_id NOT IN (SELECT ward_id FROM wards)) FROM admissions
  UNION ALL SELECT 'admissions', 'bed_id', count(*) FILTER (WHERE bed_id < 1 OR bed_id > (SELECT n FROM beds)) FROM admissions
  UNION ALL SELECT 'admissions', 'primary_diagnosis_id', count(*) FILTER (WHERE primary_diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses)) FROM admissions
  UNION ALL SELECT 'admissions', 'attending_doctor_id', count(*) FILTER (WHERE attending_doctor_id NOT IN (SELECT staff_id FROM staff)) FROM admissions
  UNION ALL SELECT 'doses', 'patient_id', count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) FROM doses
  UNION ALL SELECT 'doses', 'admission_id', count(*) FILTER (WHERE admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)) FROM doses
  UNION ALL SELECT 'doses', 'medication_id', count(*) FILTER (WHERE medication_id NOT IN (SELECT medication_id FROM medications)) FROM doses
  UNION ALL SELECT 'doses', 'prescribed_by_staff_id', count(*) FILTER (WHERE prescribed_by_staff_id NOT IN (SELECT staff_id FROM staff)) FROM doses
  UNION ALL SELECT 'doses', 'administered_by_staff_id', count(*) FILTER (WHERE administered_by_staff_id NOT IN (SELECT staff_id FROM staff)) FROM doses
  UNION ALL SELECT 'vitals', 'patient_id', count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) FROM vitals
  UNION ALL SELECT 'vitals', 'admission_id', count(*) FILTER (WHERE admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)) FROM vitals
  UNION ALL SELECT 'vitals', 'recorded_by_staff_id', count(*) FILTER (WHERE recorded_by_staff_id NOT IN (SELECT staff_id FROM staff)) FROM vitals
  UNION ALL SELECT 'activities', 'patient_id', count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) FROM activities
  UNION ALL SELECT 'activities', 'admission_id', count(*) FILTER (WHERE admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)) FROM activities
  UNION ALL SELECT 'activities', 'recorded_by_staff_id', count(*) FILTER (WHERE recorded_by_staff_id NOT IN (SELECT staff_id FROM staff)) FROM activities
  UNION ALL SELECT 'procedures', 'patient_id', count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) FROM procedures
  UNION ALL SELECT 'procedures', 'admission_id', count(*) FILTER (WHERE admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)) FROM procedures
  UNION ALL SELECT 'procedures', 'procedure_id', count(*) FILTER (WHERE procedure_id NOT IN (SELECT procedure_id FROM procedure_catalog)) FROM procedures
  UNION ALL SELECT 'procedures', 'performed_by_staff_id', count(*) FILTER (WHERE performed_by_staff_id NOT IN (SELECT staff_id FROM staff)) FROM procedures)
SELECT t AS table_name, t || '.' || c AS constraint_name, 'primary_key' AS kind, CAST(v AS BIGINT) AS violations FROM pk
UNION ALL
SELECT 'patients', 'patients.mrn', 'unique', count(mrn) - count(DISTINCT mrn) FROM patients
UNION ALL
SELECT t, t || '.' || c, 'foreign_key', CAST(v AS BIGINT) FROM fk
