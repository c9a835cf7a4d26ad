-- Most common consecutive diagnosis transitions over 24 months (pairs seen at least 3 times).
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
w AS (SELECT s.patient_id, s.admission_id, s.admission_date, d.diagnosis_name
      FROM s JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
      WHERE s.patient_id IS NOT NULL AND s.admission_date >= DATE '2023-12-31'),
q AS (SELECT diagnosis_name AS f, admission_date AS fd,
             lead(diagnosis_name) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS t,
             lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS td,
             lead(admission_id) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS tid
      FROM w),
g AS (SELECT f, t, count(*) AS n, sum(td - fd) AS gap FROM q WHERE tid IS NOT NULL GROUP BY 1, 2
      HAVING count(*) >= 3)
SELECT f AS from_diagnosis, t AS to_diagnosis, n AS transitions,
       CAST(sign(gap) * ((2 * abs(gap) + n) // (2 * n)) AS DOUBLE) AS avg_days_between
FROM g ORDER BY transitions DESC, from_diagnosis, to_diagnosis LIMIT 20
