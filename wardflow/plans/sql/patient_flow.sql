-- Dashboard form of the ninety-day admission mix.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
w AS (SELECT upper(trim(admission_type)) AS t, length_of_stay AS los FROM s
      WHERE admission_date >= DATE '2025-10-02'),
g AS (SELECT t, count(*) AS n, sum(los) AS ls, count(los) AS lc FROM w GROUP BY t)
SELECT t AS admission_type, n AS admissions,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los
FROM g
