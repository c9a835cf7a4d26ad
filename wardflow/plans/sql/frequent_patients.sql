-- Patients with three or more stays admitted in the last twelve months.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
w AS (SELECT s.*, d.diagnosis_name FROM s JOIN p ON p.patient_id = s.patient_id
      LEFT JOIN diagnoses d ON d.diagnosis_id = s.primary_diagnosis_id
      WHERE s.admission_date >= DATE '2024-12-31'),
g AS (SELECT patient_id, count(*) AS n, min(admission_date) AS fa, max(admission_date) AS la,
             sum(length_of_stay) AS ls, count(length_of_stay) AS lc,
             sum(CAST(round(CAST(total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS ch,
             string_agg(DISTINCT diagnosis_name, '; ' ORDER BY diagnosis_name) AS dx
      FROM w GROUP BY 1 HAVING count(*) >= 3)
SELECT g.patient_id, p.mrn, p.first_name || ' ' || p.last_name AS patient_name, g.n AS admissions,
       g.fa AS first_admission, g.la AS last_admission,
       CASE WHEN lc > 0 THEN sign(ls) * ((20 * abs(ls) + lc) // (2 * lc)) / 10 END AS avg_los,
       CAST(g.ch AS DECIMAL(22, 2)) AS total_charges, g.dx AS diagnoses
FROM g JOIN p ON p.patient_id = g.patient_id
