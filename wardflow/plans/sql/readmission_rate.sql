-- Flagged share of the latest 60 days of discharges.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
w AS (SELECT * FROM s WHERE discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 60 DAY)
SELECT CASE WHEN count(*) > 0
            THEN ((2000 * count(*) FILTER (WHERE is_readmission) + count(*)) // (2 * count(*))) / 10
       END AS readmission_rate
FROM w
