-- Occupancy above 90 percent warns; readmission rate above 15 percent is an error.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
occ AS (SELECT count(DISTINCT patient_id) AS n FROM s
        WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31'),
beds AS (SELECT sum(bed_capacity) AS b FROM wards),
o AS (SELECT ((2000 * n + b) // (2 * b)) / 10 AS rate FROM occ, beds),
w AS (SELECT * FROM s WHERE discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 60 DAY),
r AS (SELECT CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE is_readmission) + count(*))
                                         // (2 * count(*))) / 10 END AS rate FROM w)
SELECT 'warning' AS level, 'high_occupancy' AS alert, rate AS value FROM o WHERE rate > 90
UNION ALL
SELECT 'error', 'high_readmission', rate FROM r WHERE rate > 15
