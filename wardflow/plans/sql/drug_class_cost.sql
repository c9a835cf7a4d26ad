-- Thirty-day cost of given doses per drug class.
WITH d AS (SELECT DISTINCT ON (mar_id) * FROM doses
           WHERE scheduled_datetime >= TIMESTAMP '2025-12-01 00:00:00' AND upper(trim(status)) = 'GIVEN'),
g AS (SELECT m.drug_class, count(*) AS n, count(DISTINCT d.patient_id) AS pats,
             sum(CAST(round(CAST(m.cost_per_unit AS DECIMAL(18, 4)), 2) * 100 AS BIGINT)) AS cents
      FROM d JOIN medications m ON m.medication_id = d.medication_id GROUP BY 1)
SELECT drug_class, n AS doses, pats AS patients, CAST(cents / 100 AS DECIMAL(18, 2)) AS total_cost,
       CAST(((2 * cents + n) // (2 * n)) / 100 AS DECIMAL(18, 2)) AS cost_per_dose,
       CAST(((2 * cents + pats) // (2 * pats)) / 100 AS DECIMAL(18, 2)) AS cost_per_patient
FROM g
