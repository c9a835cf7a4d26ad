-- Dashboard form of the ninety-day dispositions.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
w AS (SELECT * FROM s WHERE discharge_date >= DATE '2025-10-02'),
g AS (SELECT discharge_disposition AS d, count(*) AS n, sum(length_of_stay) AS ls,
             count(length_of_stay) AS lc FROM w GROUP BY 1)
SELECT d AS discharge_disposition, n AS discharges,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los,
       ((2000 * n + (SELECT count(*) FROM w)) // (2 * (SELECT count(*) FROM w))) / 10 AS share
FROM g
