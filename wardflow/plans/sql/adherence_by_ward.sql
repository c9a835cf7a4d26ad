-- Given share per ward over the latest 30 days of scheduled doses.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT * FROM d WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 30 DAY)
SELECT wa.ward_name, count(*) AS total_doses,
       count(*) FILTER (WHERE upper(trim(w.status)) = 'GIVEN') AS given_doses,
       ((2000 * count(*) FILTER (WHERE upper(trim(w.status)) = 'GIVEN') + count(*)) // (2 * count(*))) / 10
         AS adherence_rate
FROM w JOIN s ON s.admission_id = w.admission_id JOIN wards wa ON wa.ward_id = s.ward_id
GROUP BY 1
