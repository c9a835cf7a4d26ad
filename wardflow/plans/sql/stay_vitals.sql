-- Vital-sign chart of each stay over the last three days, values as recorded.
SELECT admission_id, vital_id, recorded_datetime, blood_pressure_systolic, blood_pressure_diastolic,
       heart_rate, temperature, respiratory_rate, oxygen_saturation, pain_level, consciousness_level
FROM (SELECT DISTINCT ON (vital_id) * FROM vitals)
WHERE recorded_datetime >= TIMESTAMP '2025-12-28 00:00:00'
