-- Monthly mortality among discharges and mean daily bed occupancy, 2021-01 to 2025-12.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
st AS (SELECT s.* FROM s JOIN wards w ON w.ward_id = s.ward_id
       WHERE s.admission_date IS NOT NULL AND (s.discharge_date IS NULL OR s.discharge_date >= s.admission_date)),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
census AS (SELECT days.day, count(st.admission_id) AS n
           FROM days LEFT JOIN st ON st.admission_date <= days.day
             AND (st.discharge_date IS NULL OR st.discharge_date > days.day)
           GROUP BY 1),
occ AS (SELECT strftime(day, '%Y-%m') AS ym, sum(n) AS census, count(*) AS ndays FROM census GROUP BY 1),
cap AS (SELECT sum(bed_capacity) AS beds FROM wards),
dis AS (SELECT strftime(discharge_date, '%Y-%m') AS ym, count(*) AS n,
               count(*) FILTER (WHERE discharge_disposition = 'Expired') AS deaths
        FROM s WHERE discharge_date IS NOT NULL AND discharge_date <= DATE '2025-12-31' GROUP BY 1)
SELECT occ.ym AS year_month, coalesce(dis.n, 0) AS discharges, coalesce(dis.deaths, 0) AS deaths,
       CASE WHEN dis.n > 0 THEN ((20000 * dis.deaths + dis.n) // (2 * dis.n)) / 100 END AS mortality_rate,
       ((20000 * occ.census + cap.beds * occ.ndays) // (2 * cap.beds * occ.ndays)) / 100 AS avg_bed_occupancy_rate
FROM occ CROSS JOIN cap LEFT JOIN dis ON dis.ym = occ.ym
