-- Rows before and after removing exact copies, per growing feed.
WITH c AS (
  SELECT 'staff' AS t, (SELECT count(*) FROM staff) AS i, (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS o
  UNION ALL SELECT 'patients', (SELECT count(*) FROM patients), (SELECT count(*) FROM (SELECT DISTINCT * FROM patients))
  UNION ALL SELECT 'patient_changes', (SELECT count(*) FROM patient_changes), (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_changes))
  UNION ALL SELECT 'admissions', (SELECT count(*) FROM admissions), (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions))
  UNION ALL SELECT 'doses', (SELECT count(*) FROM doses), (SELECT count(*) FROM (SELECT DISTINCT * FROM doses))
  UNION ALL SELECT 'vitals', (SELECT count(*) FROM vitals), (SELECT count(*) FROM (SELECT DISTINCT * FROM vitals))
  UNION ALL SELECT 'activities', (SELECT count(*) FROM activities), (SELECT count(*) FROM (SELECT DISTINCT * FROM activities))
  UNION ALL SELECT 'procedures', (SELECT count(*) FROM procedures), (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)))
SELECT t AS table_name, i AS rows_in, o AS rows_out, i - o AS copies_removed FROM c
