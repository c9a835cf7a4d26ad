-- Share of patients still in hospital after each day, per diagnosis, with open stays at risk until 2025-12-31.
WITH stays AS (
  SELECT primary_diagnosis_id AS diagnosis_id, coalesce(discharge_date <= DATE '2025-12-31', false) AS ended,
         least(coalesce(discharge_date, DATE '2025-12-31'), DATE '2025-12-31') - admission_date AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) AS n FROM admissions)
  WHERE n = 1 AND admission_date <= DATE '2025-12-31' AND (discharge_date IS NULL OR discharge_date >= admission_date)
    AND primary_diagnosis_id IN (SELECT diagnosis_id FROM diagnoses)
), days AS (SELECT diagnosis_id, day, count(*) FILTER (ended) AS discharges FROM stays GROUP BY ALL HAVING discharges > 0),
risk AS (SELECT d.*, (SELECT count(*) FROM stays s WHERE s.diagnosis_id = d.diagnosis_id AND s.day >= d.day) AS at_risk FROM days d)
SELECT diagnosis_id, CAST(day AS INTEGER) AS day, at_risk, discharges,
       product(1 - discharges / at_risk) OVER (PARTITION BY diagnosis_id ORDER BY day) AS still_in
FROM risk
