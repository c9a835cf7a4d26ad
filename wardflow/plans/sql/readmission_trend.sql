-- Monthly discharges and readmission rate over twelve calendar months.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS month, count(*) AS discharges,
       count(*) FILTER (WHERE is_readmission) AS readmissions,
       ((2000 * count(*) FILTER (WHERE is_readmission) + count(*)) // (2 * count(*))) / 10
         AS readmission_rate
FROM s WHERE discharge_date >= DATE '2024-12-31'
GROUP BY 1
