-- Length of stay per ward over the latest 120 days of discharges.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
g AS (SELECT w.ward_name, w.ward_type, count(*) AS n, sum(length_of_stay) AS ls,
             count(length_of_stay) AS lc, min(length_of_stay) AS mn, max(length_of_stay) AS mx
      FROM s JOIN wards w ON w.ward_id = s.ward_id
      WHERE s.discharge_date >= (SELECT max(discharge_date) FROM s) - INTERVAL 120 DAY
      GROUP BY 1, 2)
SELECT ward_name, ward_type, n AS discharges,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los,
       mn AS min_los, mx AS max_los
FROM g
