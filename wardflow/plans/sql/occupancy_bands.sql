-- Each ward's occupancy labelled high, normal or low.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
occ AS (SELECT ward_id, count(*) AS n FROM s
        WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31' GROUP BY ward_id),
b AS (SELECT w.ward_id, w.ward_name,
             ((2000 * coalesce(o.n, 0) + w.bed_capacity) // (2 * w.bed_capacity)) / 10 AS pct
      FROM wards w LEFT JOIN occ o ON o.ward_id = w.ward_id)
SELECT ward_id, ward_name, pct AS occupancy_pct,
       CASE WHEN pct > 90 THEN 'High' WHEN pct < 50 THEN 'Low' ELSE 'Normal' END AS band
FROM b
