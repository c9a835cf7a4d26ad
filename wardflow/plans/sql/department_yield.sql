-- Ninety-day revenue per department, per stay and per patient-day.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
g AS (SELECT w.department, count(*) AS n,
             sum(CAST(round(CAST(s.total_charges AS DECIMAL(18, 4)), 2) * 100 AS BIGINT)) AS cents,
             sum(s.length_of_stay) AS days
      FROM s JOIN wards w ON w.ward_id = s.ward_id WHERE s.discharge_date >= DATE '2025-10-02'
      GROUP BY 1)
SELECT department, n AS stays, CAST(coalesce(cents, 0) / 100 AS DECIMAL(22, 2)) AS revenue,
       CAST(sign(coalesce(cents, 0)) * ((2 * abs(coalesce(cents, 0)) + n) // (2 * n)) / 100 AS DECIMAL(22, 2))
         AS revenue_per_stay,
       CASE WHEN days <> 0 THEN CAST(sign(cents) * sign(days) * ((2 * abs(cents) + abs(days)) // (2 * abs(days)))
                                     / 100 AS DECIMAL(22, 2)) END AS revenue_per_patient_day
FROM g
