-- Every ward's active stays, available beds and occupancy.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
occ AS (SELECT ward_id, count(*) AS n FROM s
        WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31' GROUP BY ward_id)
SELECT w.ward_id, w.ward_name, w.ward_type, w.bed_capacity,
       CAST(coalesce(o.n, 0) AS BIGINT) AS occupied,
       CAST(w.bed_capacity - coalesce(o.n, 0) AS BIGINT) AS available,
       CASE WHEN w.bed_capacity > 0
            THEN ((2000 * coalesce(o.n, 0) + w.bed_capacity) // (2 * w.bed_capacity)) / 10 END
         AS occupancy_pct
FROM wards w LEFT JOIN occ o ON o.ward_id = w.ward_id
