-- Admissions per month for the twelve latest months with stays.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT CAST(date_trunc('month', admission_date) AS DATE) AS month, count(*) AS admissions
FROM s WHERE admission_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 12
