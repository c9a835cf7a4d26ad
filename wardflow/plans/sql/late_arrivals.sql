-- Late-arriving records per feed and event month.
WITH e AS (
  SELECT 'admissions' AS t, coalesce(discharge_datetime, admission_datetime) AS ev, created_at FROM admissions
  UNION ALL SELECT 'doses', coalesce(administered_datetime, scheduled_datetime), created_at FROM doses
  UNION ALL SELECT 'vitals', recorded_datetime, created_at FROM vitals
  UNION ALL SELECT 'activities', recorded_datetime, created_at FROM activities
  UNION ALL SELECT 'procedures', coalesce(actual_datetime, scheduled_datetime), created_at FROM procedures),
x AS (SELECT t, CAST(date_trunc('month', ev) AS DATE) AS month,
             epoch_us(created_at) - epoch_us(ev) AS us FROM e WHERE ev IS NOT NULL)
SELECT t AS source_table, month, count(*) AS rows, count(*) FILTER (WHERE us > 86400000000) AS late_rows,
       CAST(floor(max(us) / 3600000000) AS BIGINT) AS max_delay_hours
FROM x GROUP BY 1, 2
