-- Mean stay over the latest 60 days of discharges and over the 30 days to T.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
a AS (SELECT sum(length_of_stay) AS ls, count(length_of_stay) AS lc FROM s
      WHERE discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 60 DAY),
b AS (SELECT sum(length_of_stay) AS ls, count(length_of_stay) AS lc FROM s
      WHERE discharge_date >= DATE '2025-12-01')
SELECT CASE WHEN a.lc > 0 THEN sign(a.ls) * ((20 * abs(a.ls) + a.lc) // (2 * a.lc)) / 10 END
         AS avg_los_latest_60d,
       CASE WHEN b.lc > 0 THEN sign(b.ls) * ((20 * abs(b.ls) + b.lc) // (2 * b.lc)) / 10 END
         AS avg_los_last_30d
FROM a, b
