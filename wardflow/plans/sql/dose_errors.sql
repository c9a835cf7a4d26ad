-- Missed, refused and held doses per ward over the latest 60 days of scheduled doses.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT *, upper(trim(status)) AS st FROM d
      WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 60 DAY)
SELECT wa.ward_name,
       CASE st WHEN 'MISSED' THEN 'Missed' WHEN 'REFUSED' THEN 'Refused' ELSE 'Held' END AS status,
       count(*) AS error_count
FROM w JOIN s ON s.admission_id = w.admission_id JOIN wards wa ON wa.ward_id = s.ward_id
WHERE st IN ('MISSED', 'REFUSED', 'HELD')
GROUP BY 1, 2
