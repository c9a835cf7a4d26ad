-- Doses and cost per drug class among the fifteen most used drugs.
WITH t90 AS (SELECT * FROM (SELECT DISTINCT ON (mar_id) * FROM doses)
        WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 90 DAY),
top AS (SELECT m.medication_id, m.drug_name, m.drug_class, count(*) AS doses,
               CAST(sum(CAST(round(CAST(m.cost_per_unit AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
        FROM t90 JOIN medications m ON m.medication_id = t90.medication_id
        GROUP BY 1, 2, 3 ORDER BY doses DESC, medication_id LIMIT 15)
SELECT drug_class, CAST(sum(doses) AS BIGINT) AS doses, CAST(sum(total_cost) AS DECIMAL(28, 2)) AS total_cost
FROM top GROUP BY 1
