-- Hospital bed totals over the per-ward bed status.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
occ AS (SELECT ward_id, count(*) AS n FROM s
        WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31' GROUP BY ward_id),
b AS (SELECT sum(w.bed_capacity) AS beds, sum(coalesce(o.n, 0)) AS occ,
             sum(w.bed_capacity - coalesce(o.n, 0)) AS av
      FROM wards w LEFT JOIN occ o ON o.ward_id = w.ward_id)
SELECT CAST(beds AS BIGINT) AS total_beds, CAST(occ AS BIGINT) AS occupied, CAST(av AS BIGINT) AS available,
       CASE WHEN beds > 0 THEN sign(av) * ((2000 * abs(av) + beds) // (2 * beds)) / 10 END AS available_pct
FROM b
