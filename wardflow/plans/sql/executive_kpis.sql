-- Four headline figures with deltas against the targets.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
occ AS (SELECT count(DISTINCT patient_id) AS n FROM s
        WHERE discharge_date IS NULL OR discharge_date >= DATE '2025-12-31'),
beds AS (SELECT sum(bed_capacity) AS b FROM wards),
o AS (SELECT n, ((2000 * n + b) // (2 * b)) / 10 AS rate FROM occ, beds),
l AS (SELECT sum(length_of_stay) AS ls, count(length_of_stay) AS lc FROM s
      WHERE discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 60 DAY),
w AS (SELECT * FROM s WHERE discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 60 DAY),
r AS (SELECT CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE is_readmission) + count(*))
                                         // (2 * count(*))) / 10 END AS rate FROM w),
d AS (SELECT count(*) AS n FROM s WHERE admission_date = (SELECT max(admission_date) FROM s))
SELECT o.n AS current_patients, o.rate AS occupancy_rate, round(o.rate - 85, 1) AS occupancy_delta,
       CASE WHEN l.lc > 0 THEN sign(l.ls) * ((20 * abs(l.ls) + l.lc) // (2 * l.lc)) / 10 END AS avg_los,
       r.rate AS readmission_rate, CASE WHEN r.rate <> 0 THEN round(r.rate - 12, 1) END AS readmission_delta,
       d.n AS latest_day_admissions
FROM o, l, r, d
