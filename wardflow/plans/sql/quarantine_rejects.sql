-- Raw rows the silver builds leave out, with the first broken rule.
SELECT 'admissions' AS source_table, admission_id AS record_id,
       CASE WHEN admission_date IS NULL THEN 'no_admission_date'
            WHEN admission_datetime IS NULL THEN 'no_admission_time'
            WHEN discharge_datetime IS NULL THEN 'no_discharge_time'
            WHEN discharge_datetime < admission_datetime THEN 'discharge_before_admission'
            ELSE 'bad_length_of_stay' END AS reason
FROM admissions
WHERE NOT coalesce(admission_date IS NOT NULL AND admission_datetime IS NOT NULL
                   AND discharge_datetime >= admission_datetime AND length_of_stay >= 0, false)
UNION ALL
SELECT 'doses', mar_id, CASE WHEN scheduled_datetime IS NULL THEN 'no_scheduled_time' ELSE 'unknown_status' END
FROM doses
WHERE scheduled_datetime IS NULL OR status IS NULL OR status NOT IN ('Given', 'Missed', 'Refused', 'Held')
UNION ALL
SELECT 'vitals', vital_id, 'no_recorded_time' FROM vitals WHERE recorded_datetime IS NULL
UNION ALL
SELECT 'activities', activity_id, 'no_activity_date' FROM activities WHERE activity_date IS NULL
