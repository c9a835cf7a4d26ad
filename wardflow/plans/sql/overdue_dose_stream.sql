-- Doses not given within an hour of their time, and when the drug was given later that day.
WITH once AS (
  SELECT DISTINCT mar_id, admission_id, medication_id, scheduled_datetime, administered_datetime, upper(trim(status)) AS outcome
  FROM doses WHERE created_at <= scheduled_datetime + INTERVAL 30 DAY
), given AS (SELECT * FROM once WHERE outcome = 'GIVEN' AND administered_datetime IS NOT NULL)
SELECT m.mar_id, m.admission_id, m.medication_id, m.scheduled_datetime + INTERVAL 60 MINUTE AS overdue_since,
       min(g.administered_datetime) FILTER (g.administered_datetime > m.scheduled_datetime + INTERVAL 60 MINUTE
                                            AND g.administered_datetime <= m.scheduled_datetime + INTERVAL 24 HOUR) AS given_at
FROM once m LEFT JOIN given g ON g.admission_id = m.admission_id AND g.medication_id = m.medication_id
WHERE m.outcome IN ('MISSED', 'REFUSED', 'HELD')
GROUP BY ALL
HAVING coalesce(count(*) FILTER (g.administered_datetime BETWEEN m.scheduled_datetime - INTERVAL 60 MINUTE
                                                          AND m.scheduled_datetime + INTERVAL 60 MINUTE), 0) = 0
