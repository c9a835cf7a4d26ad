-- Silver vital signs.
WITH sv AS (
  SELECT vital_id, patient_id, admission_id, recorded_datetime, recorded_by_staff_id,
         CASE WHEN blood_pressure_systolic BETWEEN 70 AND 250 THEN blood_pressure_systolic END AS blood_pressure_systolic,
         CASE WHEN blood_pressure_diastolic BETWEEN 40 AND 150 THEN blood_pressure_diastolic END AS blood_pressure_diastolic,
         CASE WHEN heart_rate BETWEEN 30 AND 200 THEN heart_rate END AS heart_rate,
         CAST(round(CAST(CASE WHEN temperature BETWEEN 32.0 AND 43.0 THEN temperature END AS DECIMAL(18, 6)), 1)
              AS DECIMAL(4, 1)) AS temperature,
         CASE WHEN respiratory_rate BETWEEN 8 AND 40 THEN respiratory_rate END AS respiratory_rate,
         CASE WHEN oxygen_saturation BETWEEN 70 AND 100 THEN oxygen_saturation END AS oxygen_saturation,
         pain_level, consciousness_level, TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM vitals WHERE recorded_datetime IS NOT NULL)
SELECT * FROM sv
