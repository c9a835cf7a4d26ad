-- Scheduled and given doses per hour of day over the latest 30 days.
WITH d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT * FROM d WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 30 DAY)
SELECT CAST(hour(scheduled_datetime) AS INTEGER) AS hour, count(*) AS scheduled,
       count(*) FILTER (WHERE upper(trim(status)) = 'GIVEN') AS given,
       ((2000 * count(*) FILTER (WHERE upper(trim(status)) = 'GIVEN') + count(*)) // (2 * count(*))) / 10
         AS on_time_rate
FROM w GROUP BY 1
