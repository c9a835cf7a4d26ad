-- Revenue and stays per department over the latest 120 days of discharges.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT w.department,
       CAST(sum(CAST(round(CAST(s.total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS DECIMAL(22, 2))
         AS revenue,
       count(*) AS stays
FROM s JOIN wards w ON w.ward_id = s.ward_id
WHERE s.discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 120 DAY
GROUP BY 1
