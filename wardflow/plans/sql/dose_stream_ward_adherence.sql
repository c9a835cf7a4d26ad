-- Adherence per ward and day over dose records written within 30 days of their schedule.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
d AS (SELECT DISTINCT ON (mar_id) * FROM doses
      WHERE scheduled_datetime IS NOT NULL AND created_at <= scheduled_datetime + INTERVAL 30 DAY),
g AS (SELECT s.ward_id, CAST(d.scheduled_datetime AS DATE) AS day, count(*) AS n,
             count(*) FILTER (WHERE upper(trim(d.status)) = 'GIVEN') AS gv
      FROM d JOIN s ON s.admission_id = d.admission_id JOIN wards w ON w.ward_id = s.ward_id GROUP BY 1, 2)
SELECT ward_id, day, n AS scheduled, gv AS given, ((2000 * gv + n) // (2 * n)) / 10 AS adherence_rate FROM g
