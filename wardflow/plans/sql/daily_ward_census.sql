-- True daily census per ward, every day from 2021-01-01 to 2025-12-31.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
st AS (SELECT s.* FROM s JOIN wards w ON w.ward_id = s.ward_id
       WHERE s.admission_date IS NOT NULL AND (s.discharge_date IS NULL OR s.discharge_date >= s.admission_date)),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
grid AS (SELECT w.ward_id, w.bed_capacity, days.day FROM wards w, days),
a AS (SELECT ward_id, admission_date AS day, count(*) AS n FROM st GROUP BY 1, 2),
d AS (SELECT ward_id, discharge_date AS day, count(*) AS n FROM st WHERE discharge_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT g.ward_id, g.day, count(st.admission_id) AS n
      FROM grid g LEFT JOIN st ON st.ward_id = g.ward_id AND st.admission_date <= g.day
        AND (st.discharge_date IS NULL OR st.discharge_date > g.day)
      GROUP BY 1, 2)
SELECT g.ward_id, g.day, coalesce(a.n, 0) AS admissions, coalesce(d.n, 0) AS discharges, c.n AS census,
       ((2000 * c.n + g.bed_capacity) // (2 * g.bed_capacity)) / 10 AS occupancy_rate
FROM grid g JOIN c ON c.ward_id = g.ward_id AND c.day = g.day
LEFT JOIN a ON a.ward_id = g.ward_id AND a.day = g.day
LEFT JOIN d ON d.ward_id = g.ward_id AND d.day = g.day
