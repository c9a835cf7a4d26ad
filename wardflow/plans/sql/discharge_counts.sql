-- Forecast discharges in total, per date and per ward.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT patient_id FROM patients),
f AS (SELECT s.discharge_date, w.ward_name
      FROM s JOIN p ON p.patient_id = s.patient_id JOIN wards w ON w.ward_id = s.ward_id
      JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
      WHERE s.discharge_date BETWEEN DATE '2025-12-31' AND DATE '2026-01-02')
SELECT 'total' AS level, CAST(NULL AS DATE) AS discharge_date, CAST(NULL AS VARCHAR) AS ward_name,
       count(*) AS discharges FROM f
UNION ALL SELECT 'date', discharge_date, NULL, count(*) FROM f GROUP BY discharge_date
UNION ALL SELECT 'ward', NULL, ward_name, count(*) FROM f GROUP BY ward_name
