-- Mobility progress of patients in active stays with three or more assessments.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
a AS (SELECT DISTINCT ON (activity_id) * FROM activities WHERE activity_date IS NOT NULL),
w AS (SELECT a.* FROM a JOIN s ON s.admission_id = a.admission_id
      WHERE (s.discharge_date IS NULL OR s.discharge_date >= DATE '2025-12-31')
        AND a.patient_id IN (SELECT patient_id FROM p)),
g AS (SELECT patient_id, count(*) AS n, min(activity_date) AS fd, max(activity_date) AS ld,
             min(mobility_score) AS mn, max(mobility_score) AS mx,
             first(mobility_score ORDER BY activity_date, activity_id) AS first_score,
             last(mobility_score ORDER BY activity_date, activity_id) AS last_score,
             sum(pain_level) AS ps, count(pain_level) AS pc
      FROM w GROUP BY 1 HAVING count(*) >= 3)
SELECT g.patient_id, p.first_name || ' ' || p.last_name AS patient_name, g.n AS assessments,
       g.fd AS first_date, g.ld AS last_date, CAST(g.ld - g.fd AS INTEGER) AS days_between,
       g.mn AS initial_mobility, g.mx AS latest_mobility, g.mx - g.mn AS improvement,
       g.last_score - g.first_score AS net_change,
       CASE WHEN pc > 0 THEN sign(ps) * ((20 * abs(ps) + pc) // (2 * pc)) / 10 END AS avg_pain
FROM g JOIN p ON p.patient_id = g.patient_id
