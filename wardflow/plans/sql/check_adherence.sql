-- All-time given share of gold doses.
WITH sd AS (
  SELECT mar_id, patient_id, admission_id, medication_id, prescribed_by_staff_id, administered_by_staff_id,
         scheduled_datetime, administered_datetime, trim(dosage) AS dosage, upper(trim(route)) AS route,
         upper(trim(status)) AS status, reason_if_not_given,
         coalesce(status = 'Given' AND administered_datetime IS NOT NULL
                  AND abs(datediff('minute', date_trunc('minute', scheduled_datetime),
                                   date_trunc('minute', administered_datetime))) <= 60, false) AS given_on_time,
         TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM doses WHERE scheduled_datetime IS NOT NULL AND status IN ('Given', 'Missed', 'Refused', 'Held'))
SELECT 'Overall Medication Adherence' AS metric_name,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE upper(status) = 'GIVEN') + count(*))
                                    // (2 * count(*))) / 100 END AS value
FROM sd
