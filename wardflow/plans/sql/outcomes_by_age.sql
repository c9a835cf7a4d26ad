-- Twelve-month outcomes per age band (calendar-year age; unknown birth date is 65+).
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
w AS (SELECT s.*, 2025 - year(p.date_of_birth) AS age,
             CAST(round(CAST(s.total_charges AS DECIMAL(18, 4)), 2) * 100 AS BIGINT) AS cents
      FROM s JOIN p ON p.patient_id = s.patient_id WHERE s.discharge_date >= DATE '2024-12-31'),
b AS (SELECT CASE WHEN age IS NULL THEN '65+' WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44'
                  WHEN age < 65 THEN '45-64' ELSE '65+' END AS band, * FROM w),
g AS (SELECT band, count(*) AS n, sum(length_of_stay) AS ls, count(length_of_stay) AS lc,
             count(*) FILTER (WHERE is_readmission) AS r, sum(cents) AS cs, count(cents) AS cc
      FROM b GROUP BY 1)
SELECT band AS age_band, n AS stays,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los,
       ((2000 * r + n) // (2 * n)) / 10 AS readmission_rate,
       CASE WHEN cc > 0 THEN CAST(sign(cs) * ((2 * abs(cs) + cc) // (2 * cc)) / 100 AS DECIMAL(14, 2))
       END AS avg_charges
FROM g
