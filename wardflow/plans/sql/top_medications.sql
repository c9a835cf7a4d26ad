-- Fifteen most administered drugs over the latest 90 days, any status.
WITH d AS (SELECT DISTINCT ON (mar_id) * FROM doses),
w AS (SELECT * FROM d WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 90 DAY)
SELECT m.medication_id, m.drug_name, m.drug_class, count(*) AS doses,
       CAST(sum(CAST(round(CAST(m.cost_per_unit AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2))
         AS total_cost
FROM w JOIN medications m ON m.medication_id = w.medication_id
GROUP BY 1, 2, 3 ORDER BY doses DESC, medication_id LIMIT 15
