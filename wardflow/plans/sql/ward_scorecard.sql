-- Per-ward 30-day scorecard over stays open or discharged since T - 30 days.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
win AS (SELECT * FROM s WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-01'),
g AS (SELECT ward_id, count(DISTINCT patient_id) AS pats,
             count(*) FILTER (WHERE admission_date >= DATE '2025-12-01') AS adm30,
             sum(length_of_stay) FILTER (WHERE discharge_date IS NOT NULL) AS los_s,
             count(length_of_stay) FILTER (WHERE discharge_date IS NOT NULL) AS los_n,
             count(*) FILTER (WHERE is_readmission) AS readm, count(*) AS n
      FROM win GROUP BY ward_id)
SELECT w.ward_id, w.ward_name, w.bed_capacity,
       CAST(coalesce(g.pats, 0) AS BIGINT) AS current_patients,
       CASE WHEN w.bed_capacity > 0
            THEN ((2000 * coalesce(g.pats, 0) + w.bed_capacity) // (2 * w.bed_capacity)) / 10 END
         AS occupancy_rate,
       CAST(coalesce(g.adm30, 0) AS BIGINT) AS admissions_30d,
       CASE WHEN g.los_n > 0 THEN sign(g.los_s) * ((20 * abs(g.los_s) + g.los_n) // (2 * g.los_n)) / 10 END
         AS avg_los,
       CASE WHEN g.n > 0 THEN ((2000 * g.readm + g.n) // (2 * g.n)) / 10 ELSE 0.0 END AS readmission_rate
FROM wards w LEFT JOIN g ON g.ward_id = w.ward_id
