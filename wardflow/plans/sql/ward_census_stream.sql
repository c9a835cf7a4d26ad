-- Open stays per ward from the latest version of each stay.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
o AS (SELECT ward_id, count(*) AS n FROM s WHERE discharge_date IS NULL GROUP BY 1)
SELECT w.ward_id, CAST(coalesce(o.n, 0) AS BIGINT) AS open_stays, w.bed_capacity,
       ((2000 * coalesce(o.n, 0) + w.bed_capacity) // (2 * w.bed_capacity)) / 10 AS occupancy_pct
FROM wards w LEFT JOIN o ON o.ward_id = w.ward_id
