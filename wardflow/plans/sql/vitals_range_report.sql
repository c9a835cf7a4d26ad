-- Readings outside each measure's plausible range.
WITH v AS (SELECT * FROM vitals WHERE recorded_datetime IS NOT NULL),
m AS (
  SELECT 'blood_pressure_systolic' AS measure, 70.0 AS lo, 250.0 AS hi, count(blood_pressure_systolic) AS present,
         count(*) FILTER (WHERE blood_pressure_systolic NOT BETWEEN 70 AND 250) AS bad FROM v
  UNION ALL SELECT 'blood_pressure_diastolic', 40.0, 150.0, count(blood_pressure_diastolic),
         count(*) FILTER (WHERE blood_pressure_diastolic NOT BETWEEN 40 AND 150) FROM v
  UNION ALL SELECT 'heart_rate', 30.0, 200.0, count(heart_rate),
         count(*) FILTER (WHERE heart_rate NOT BETWEEN 30 AND 200) FROM v
  UNION ALL SELECT 'temperature', 32.0, 43.0, count(temperature),
         count(*) FILTER (WHERE temperature NOT BETWEEN 32.0 AND 43.0) FROM v
  UNION ALL SELECT 'respiratory_rate', 8.0, 40.0, count(respiratory_rate),
         count(*) FILTER (WHERE respiratory_rate NOT BETWEEN 8 AND 40) FROM v
  UNION ALL SELECT 'oxygen_saturation', 70.0, 100.0, count(oxygen_saturation),
         count(*) FILTER (WHERE oxygen_saturation NOT BETWEEN 70 AND 100) FROM v)
SELECT measure, CAST(lo AS DOUBLE) AS lower, CAST(hi AS DOUBLE) AS upper, present, bad AS out_of_range,
       CASE WHEN present > 0 THEN ((20000 * bad + present) // (2 * present)) / 100 END AS out_of_range_pct
FROM m
