-- Census line for the report date.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
act AS (SELECT * FROM s WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31'),
a AS (SELECT count(DISTINCT patient_id) AS n,
             count(DISTINCT CASE WHEN admission_date = DATE '2025-12-31' THEN admission_id END) AS adm,
             count(DISTINCT CASE WHEN discharge_date = DATE '2025-12-31' THEN admission_id END) AS dis
      FROM act),
b AS (SELECT sum(bed_capacity) AS beds FROM wards)
SELECT DATE '2025-12-31' AS report_date, CAST(a.n AS BIGINT) AS current_patients,
       CAST(b.beds AS BIGINT) AS total_beds,
       CASE WHEN b.beds > 0 THEN ((2000 * a.n + b.beds) // (2 * b.beds)) / 10 END AS occupancy_rate,
       CAST(a.adm AS BIGINT) AS admissions_today, CAST(a.dis AS BIGINT) AS discharges_today
FROM a, b
