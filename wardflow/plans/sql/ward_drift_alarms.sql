-- Excess of doses not given over each ward's usual share, added up day by day and never below zero.
WITH RECURSIVE given AS (
  SELECT a.ward_id, CAST(d.scheduled_datetime AS DATE) AS day, count(*) AS doses, count(*) FILTER (d.outcome <> 'GIVEN') AS missed
  FROM (SELECT DISTINCT mar_id, admission_id, scheduled_datetime, upper(trim(status)) AS outcome FROM doses WHERE scheduled_datetime IS NOT NULL) d
  JOIN (SELECT admission_id, arg_max(ward_id, created_at) AS ward_id FROM admissions GROUP BY 1) a ON a.admission_id = d.admission_id
  WHERE d.outcome IN ('GIVEN', 'MISSED', 'REFUSED', 'HELD') AND a.ward_id IN (SELECT ward_id FROM wards)
  GROUP BY ALL
), usual AS (
  SELECT ward_id, CAST(floor((sum(missed) * 2000 + sum(doses)) / (sum(doses) * 2)) AS DECIMAL(9, 3)) / 1000 AS share
  FROM given WHERE year(day) = 2021 GROUP BY 1
), days AS (
  SELECT g.*, CAST(missed - doses * (CAST(share AS DECIMAL(9, 3)) + 0.020) AS DECIMAL(18, 3)) AS step,
         row_number() OVER (PARTITION BY g.ward_id ORDER BY day) AS n
  FROM given g JOIN usual USING (ward_id) WHERE day >= DATE '2022-01-01'
), chart AS (
  SELECT ward_id, n, day, doses, missed, greatest(step, 0)::DECIMAL(18, 3) AS excess, CASE WHEN step > 0 THEN day END AS since FROM days WHERE n = 1
  UNION ALL
  SELECT d.ward_id, d.n, d.day, d.doses, d.missed, greatest(c.excess + d.step, 0)::DECIMAL(18, 3),
         CASE WHEN c.excess + d.step > 0 THEN coalesce(c.since, d.day) END
  FROM chart c JOIN days d ON d.ward_id = c.ward_id AND d.n = c.n + 1
)
SELECT ward_id, day, doses, missed, excess, excess > 20 AS alarm, since AS drifting_since FROM chart
