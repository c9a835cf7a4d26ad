-- Hospital adherence headline over the per-ward 30-day adherence.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT * FROM d WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 30 DAY),
abw AS (SELECT wa.ward_name, count(*) AS total_doses,
               count(*) FILTER (WHERE upper(trim(w.status)) = 'GIVEN') AS given_doses
        FROM w JOIN s ON s.admission_id = w.admission_id JOIN wards wa ON wa.ward_id = s.ward_id GROUP BY 1),
t AS (SELECT coalesce(sum(total_doses), 0) AS sc, coalesce(sum(given_doses), 0) AS gv FROM abw)
SELECT CAST(sc AS BIGINT) AS scheduled, CAST(gv AS BIGINT) AS given, CAST(sc - gv AS BIGINT) AS not_given,
       CASE WHEN sc > 0 THEN ((2000 * gv + sc) // (2 * sc)) / 10 ELSE 0.0 END AS adherence_rate,
       round(CASE WHEN sc > 0 THEN ((2000 * gv + sc) // (2 * sc)) / 10 ELSE 0.0 END - 95, 1) AS target_delta
FROM t
