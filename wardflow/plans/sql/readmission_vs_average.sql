-- Latest month's readmission rate against the plain mean of the monthly rates.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
t AS (SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS month,
             ((2000 * count(*) FILTER (WHERE is_readmission) + count(*)) // (2 * count(*))) / 10 AS rate
      FROM s WHERE discharge_date >= DATE '2024-12-31' GROUP BY 1)
SELECT max(month) AS latest_month, arg_max(rate, month) AS latest_rate, avg(rate) AS average_rate,
       CASE WHEN arg_max(rate, month) >= avg(rate) THEN 'above' ELSE 'below' END AS position
FROM t HAVING count(*) > 0
