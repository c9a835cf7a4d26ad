-- Wards below 95 percent adherence and wards with more than twenty non-given doses.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT * FROM d WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 30 DAY),
abw AS (SELECT wa.ward_name, count(*) AS total_doses,
               count(*) FILTER (WHERE upper(trim(w.status)) = 'GIVEN') AS given_doses
        FROM w JOIN s ON s.admission_id = w.admission_id JOIN wards wa ON wa.ward_id = s.ward_id GROUP BY 1),
e60 AS (SELECT *, upper(trim(status)) AS st FROM (SELECT DISTINCT ON (mar_id) * FROM doses)
        WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 60 DAY),
errs AS (SELECT wa.ward_name,
                CASE st WHEN 'MISSED' THEN 'Missed' WHEN 'REFUSED' THEN 'Refused' ELSE 'Held' END AS status,
                count(*) AS error_count
         FROM e60 JOIN s ON s.admission_id = e60.admission_id JOIN wards wa ON wa.ward_id = s.ward_id
         WHERE st IN ('MISSED', 'REFUSED', 'HELD') GROUP BY 1, 2)
SELECT 'low_adherence' AS kind, ward_name, ((2000 * given_doses + total_doses) // (2 * total_doses)) / 10 AS value
FROM abw WHERE ((2000 * given_doses + total_doses) // (2 * total_doses)) / 10 < 95
UNION ALL
SELECT 'many_errors', ward_name, CAST(sum(error_count) AS DOUBLE) FROM errs GROUP BY ward_name
HAVING sum(error_count) > 20
