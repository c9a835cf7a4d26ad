-- Count and share of non-given doses per status.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
e60 AS (SELECT *, upper(trim(status)) AS st FROM (SELECT DISTINCT ON (mar_id) * FROM doses)
        WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 60 DAY),
errs AS (SELECT wa.ward_name,
                CASE st WHEN 'MISSED' THEN 'Missed' WHEN 'REFUSED' THEN 'Refused' ELSE 'Held' END AS status,
                count(*) AS error_count
         FROM e60 JOIN s ON s.admission_id = e60.admission_id JOIN wards wa ON wa.ward_id = s.ward_id
         WHERE st IN ('MISSED', 'REFUSED', 'HELD') GROUP BY 1, 2),
g AS (SELECT status, sum(error_count) AS n FROM errs GROUP BY 1)
SELECT status, CAST(n AS BIGINT) AS error_count,
       ((2000 * n + (SELECT sum(n) FROM g)) // (2 * (SELECT sum(n) FROM g))) / 10 AS share
FROM g
