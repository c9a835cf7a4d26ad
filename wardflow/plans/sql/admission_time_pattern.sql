-- Admissions per weekday and hour over ninety days; Sunday is day 1.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
g AS (SELECT dayname(admission_datetime) AS dn, dayofweek(admission_datetime) + 1 AS dnum,
             hour(admission_datetime) AS h, count(*) AS n, sum(length_of_stay) AS ls,
             count(length_of_stay) AS lc
      FROM s WHERE admission_date >= DATE '2025-10-02' AND admission_datetime IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT dn AS day_of_week, CAST(dnum AS INTEGER) AS day_number, CAST(h AS INTEGER) AS hour,
       n AS admissions,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los
FROM g
