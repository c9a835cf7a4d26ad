-- Readmission rate above 12 percent; wards whose mean stay exceeds mean + one deviation.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
w AS (SELECT * FROM s WHERE discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 60 DAY),
r AS (SELECT CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE is_readmission) + count(*))
                                         // (2 * count(*))) / 10 END AS rate FROM w),
lw AS (SELECT wa.ward_name, sum(length_of_stay) AS ls, count(length_of_stay) AS lc
       FROM s JOIN wards wa ON wa.ward_id = s.ward_id
       WHERE s.discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 120 DAY
       GROUP BY wa.ward_name, wa.ward_type),
a AS (SELECT ward_name, CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los
      FROM lw),
lim AS (SELECT avg(avg_los) + stddev_samp(avg_los) AS v FROM a)
SELECT 'readmission_above_target' AS finding, CAST(NULL AS VARCHAR) AS detail, rate AS value FROM r WHERE rate > 12
UNION ALL
SELECT 'long_stay_wards', string_agg(ward_name, ', ' ORDER BY ward_name), max(lim.v)
FROM a, lim WHERE a.avg_los > lim.v HAVING count(*) > 0
