-- Gold doses with delay and timeliness.
WITH sd AS (
  SELECT mar_id, patient_id, admission_id, medication_id, prescribed_by_staff_id, administered_by_staff_id,
         scheduled_datetime, administered_datetime, trim(dosage) AS dosage, upper(trim(route)) AS route,
         upper(trim(status)) AS status, reason_if_not_given,
         coalesce(status = 'Given' AND administered_datetime IS NOT NULL
                  AND abs(datediff('minute', date_trunc('minute', scheduled_datetime),
                                   date_trunc('minute', administered_datetime))) <= 60, false) AS given_on_time,
         TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM doses WHERE scheduled_datetime IS NOT NULL AND status IN ('Given', 'Missed', 'Refused', 'Held')),
gd AS (
  SELECT sd.*, CASE WHEN upper(status) = 'GIVEN' AND administered_datetime IS NOT NULL
                    THEN CAST(datediff('minute', date_trunc('minute', scheduled_datetime),
                                       date_trunc('minute', administered_datetime)) AS INTEGER) END
                 AS administration_delay_minutes
  FROM sd)
SELECT mar_id, patient_id, admission_id, medication_id, prescribed_by_staff_id, administered_by_staff_id,
       scheduled_datetime, administered_datetime, dosage, route, status, reason_if_not_given, given_on_time,
       processed_timestamp, administration_delay_minutes,
       CASE WHEN upper(status) IS DISTINCT FROM 'GIVEN' THEN 'Not Administered'
            WHEN administration_delay_minutes BETWEEN -30 AND 30 THEN 'On Time'
            WHEN administration_delay_minutes > 30 THEN 'Late'
            WHEN administration_delay_minutes < -30 THEN 'Early' ELSE 'Unknown' END AS timeliness_category,
       TIMESTAMP '2026-01-01 00:00:00' AS created_at
FROM gd
