-- Ten diagnoses with the highest readmission rate (latest 180 days of discharges, >= 10 stays).
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
g AS (SELECT d.diagnosis_name, d.category, count(*) AS n,
             count(*) FILTER (WHERE s.is_readmission) AS r
      FROM s JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
      WHERE s.discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 180 DAY
      GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT diagnosis_name, category, n AS stays, r AS readmissions,
       ((2000 * r + n) // (2 * n)) / 10 AS readmission_rate
FROM g ORDER BY readmission_rate DESC, diagnosis_name, category LIMIT 10
