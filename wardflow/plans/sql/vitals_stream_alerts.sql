-- One alert per distinct reading with a hypertensive crisis or hypoxia.
WITH v AS (SELECT DISTINCT ON (vital_id) * FROM vitals WHERE recorded_datetime IS NOT NULL),
f AS (SELECT vital_id, admission_id, patient_id, recorded_datetime,
             coalesce(CASE WHEN blood_pressure_systolic BETWEEN 70 AND 250 THEN blood_pressure_systolic END > 180, false)
             OR coalesce(CASE WHEN blood_pressure_diastolic BETWEEN 40 AND 150 THEN blood_pressure_diastolic END > 120,
                         false) AS crisis,
             coalesce(CASE WHEN oxygen_saturation BETWEEN 70 AND 100 THEN oxygen_saturation END < 90, false) AS hypoxia
      FROM v)
SELECT * FROM f WHERE crisis OR hypoxia
