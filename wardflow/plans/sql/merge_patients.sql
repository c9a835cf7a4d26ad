-- Rows per table when registrations that share a record number are merged into the smallest id.
WITH known AS (SELECT DISTINCT patient_id, mrn FROM patients WHERE patient_id IS NOT NULL),
moved AS (
  SELECT DISTINCT k.patient_id FROM known k JOIN known o ON k.mrn = o.mrn AND o.patient_id < k.patient_id),
ids AS (
  SELECT 'patient_changes' AS table_name, patient_id FROM patient_changes
  UNION ALL SELECT 'admissions', patient_id FROM admissions
  UNION ALL SELECT 'doses', patient_id FROM doses
  UNION ALL SELECT 'vitals', patient_id FROM vitals
  UNION ALL SELECT 'activities', patient_id FROM activities
  UNION ALL SELECT 'procedures', patient_id FROM procedures
  UNION ALL SELECT 'care_plan_goals', patient_id FROM care_plan_goals
  UNION ALL SELECT 'lab_results', patient_id FROM lab_results)
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS rows_in,
       (SELECT count(DISTINCT patient_id) FROM known WHERE patient_id NOT IN (SELECT patient_id FROM moved)) AS rows_out,
       0 AS repointed
UNION ALL
SELECT table_name, count(*), count(*), count(m.patient_id)
FROM ids LEFT JOIN moved m USING (patient_id) GROUP BY table_name
