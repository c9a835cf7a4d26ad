-- Hours beds stand empty between a discharge and the next admission to the same bed.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
beds AS (SELECT w.ward_id, w.ward_name,
                sum(greatest(w.bed_capacity, 0)) OVER (ORDER BY w.ward_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS off,
                w.bed_capacity FROM wards w),
bed AS (SELECT CAST(coalesce(off, 0) + n AS BIGINT) AS bed_id, ward_id
        FROM beds, range(1, greatest(bed_capacity, 0) + 1) t(n)),
st AS (SELECT s.admission_id, s.bed_id, s.admission_datetime, s.discharge_datetime, bed.ward_id AS bw
       FROM s JOIN bed ON bed.bed_id = s.bed_id WHERE s.admission_datetime IS NOT NULL),
q AS (SELECT *, lead(admission_datetime) OVER (PARTITION BY bed_id ORDER BY admission_datetime, admission_id) AS nxt
      FROM st),
p AS (SELECT bw AS ward_id, CAST(date_trunc('month', discharge_datetime) AS DATE) AS month, bed_id,
             trunc((epoch_us(nxt) - epoch_us(discharge_datetime)) / 60000000) AS gap
      FROM q WHERE discharge_datetime IS NOT NULL AND nxt IS NOT NULL),
g AS (SELECT ward_id, month, count(DISTINCT bed_id) AS beds_used,
             count(*) FILTER (WHERE gap >= 0) AS turnovers, count(*) FILTER (WHERE gap < 0) AS conflicts,
             CAST(sum(gap) FILTER (WHERE gap >= 0) AS BIGINT) AS mins,
             quantile_disc(gap, 0.5) FILTER (WHERE gap >= 0) AS p50
      FROM p GROUP BY 1, 2)
SELECT ward_id, month, beds_used, turnovers, conflicts,
       CASE WHEN turnovers > 0 THEN ((2 * 10 * mins + 60 * turnovers) // (2 * 60 * turnovers)) / 10 END
         AS avg_turnaround_hours,
       round(p50 / 60, 1) AS median_turnaround_hours
FROM g
