-- Rows per raw feed; the bronze copy keeps every row.
WITH c AS (
  SELECT 'wards' AS t, count(*) AS n FROM wards
  UNION ALL SELECT 'diagnoses', count(*) FROM diagnoses
  UNION ALL SELECT 'medications', count(*) FROM medications
  UNION ALL SELECT 'procedure_catalog', count(*) FROM procedure_catalog
  UNION ALL SELECT 'staff', count(*) FROM staff
  UNION ALL SELECT 'patients', count(*) FROM patients
  UNION ALL SELECT 'patient_changes', count(*) FROM patient_changes
  UNION ALL SELECT 'admissions', count(*) FROM admissions
  UNION ALL SELECT 'doses', count(*) FROM doses
  UNION ALL SELECT 'vitals', count(*) FROM vitals
  UNION ALL SELECT 'activities', count(*) FROM activities
  UNION ALL SELECT 'procedures', count(*) FROM procedures)
SELECT t AS table_name, n AS rows_read, n AS rows_written FROM c
