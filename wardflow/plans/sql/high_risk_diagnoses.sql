-- Twenty primary diagnoses with the highest readmission rate over 180 days (>= 10 stays).
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
g AS (SELECT primary_diagnosis_id AS dx, count(*) AS n, count(*) FILTER (WHERE is_readmission) AS r,
             sum(length_of_stay) AS ls, count(length_of_stay) AS lc
      FROM s WHERE discharge_date >= DATE '2025-07-04' AND primary_diagnosis_id IS NOT NULL
      GROUP BY 1 HAVING count(*) >= 10)
SELECT dx AS primary_diagnosis_id, n AS stays, r AS readmissions,
       ((2000 * r + n) // (2 * n)) / 10 AS readmission_rate,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los
FROM g ORDER BY readmission_rate DESC, primary_diagnosis_id LIMIT 20
