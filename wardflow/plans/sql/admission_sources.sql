-- Ninety-day mix of normalised admission types.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
w AS (SELECT upper(trim(admission_type)) AS t, length_of_stay AS los,
             CAST(round(CAST(total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2)) AS ch
      FROM s WHERE admission_date >= DATE '2025-10-02'),
g AS (SELECT t, count(*) AS n, sum(los) AS ls, count(los) AS lc, sum(ch) AS rev FROM w GROUP BY t)
SELECT t AS admission_type, n AS admissions,
       ((2000 * n + (SELECT count(*) FROM w)) // (2 * (SELECT count(*) FROM w))) / 10 AS share,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los,
       CAST(rev AS DECIMAL(22, 2)) AS revenue
FROM g
