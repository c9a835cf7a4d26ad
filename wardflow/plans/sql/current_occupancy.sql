-- Distinct patients in active stays (latest version per stay) against total beds.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
a AS (SELECT count(DISTINCT patient_id) AS n FROM s
      WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31'),
b AS (SELECT sum(bed_capacity) AS beds FROM wards)
SELECT CAST(a.n AS BIGINT) AS current_patients, CAST(b.beds AS BIGINT) AS total_beds,
       CASE WHEN b.beds > 0 THEN ((2000 * a.n + b.beds) // (2 * b.beds)) / 10 END AS occupancy_rate
FROM a, b
