-- Hour with the most scheduled doses in the latest 30 days; earliest hour wins a tie.
WITH d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT * FROM d WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 30 DAY)
SELECT CAST(hour(scheduled_datetime) AS INTEGER) AS hour, count(*) AS scheduled
FROM w GROUP BY 1 ORDER BY scheduled DESC, hour LIMIT 1
