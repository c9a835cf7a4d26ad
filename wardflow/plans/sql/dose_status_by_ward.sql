-- Seven-day dose outcomes per ward.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
d AS (SELECT DISTINCT ON (mar_id) * FROM doses WHERE scheduled_datetime >= TIMESTAMP '2025-12-24 00:00:00'),
g AS (SELECT wa.ward_id, wa.ward_name, count(*) AS n,
             count(*) FILTER (WHERE upper(trim(d.status)) = 'GIVEN') AS gv,
             count(*) FILTER (WHERE upper(trim(d.status)) = 'MISSED') AS ms,
             count(*) FILTER (WHERE upper(trim(d.status)) = 'REFUSED') AS rf,
             count(*) FILTER (WHERE upper(trim(d.status)) = 'HELD') AS hd
      FROM d JOIN s ON s.admission_id = d.admission_id JOIN wards wa ON wa.ward_id = s.ward_id
      GROUP BY 1, 2)
SELECT ward_id, ward_name, n AS total, gv AS given, ms AS missed, rf AS refused, hd AS held,
       ((2000 * gv + n) // (2 * n)) / 10 AS adherence_rate
FROM g
