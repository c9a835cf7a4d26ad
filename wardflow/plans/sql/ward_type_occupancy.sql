-- Per ward type: the dashboard's fan-out capacity and the true capacity.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
occ AS (SELECT ward_id, count(*) AS n FROM s
        WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31' GROUP BY ward_id),
t AS (SELECT w.ward_type, sum(coalesce(o.n, 0)) AS active,
             sum(w.bed_capacity * greatest(coalesce(o.n, 0), 1)) AS fan_beds,
             sum(w.bed_capacity) AS beds
      FROM wards w LEFT JOIN occ o ON o.ward_id = w.ward_id GROUP BY w.ward_type)
SELECT ward_type, CAST(active AS BIGINT) AS active_stays, CAST(fan_beds AS BIGINT) AS total_beds,
       CASE WHEN fan_beds > 0 THEN ((2000 * active + fan_beds) // (2 * fan_beds)) / 10 END AS occupancy_rate,
       CAST(beds AS BIGINT) AS actual_beds,
       CASE WHEN beds > 0 THEN ((2000 * active + beds) // (2 * beds)) / 10 END AS actual_occupancy_rate
FROM t
