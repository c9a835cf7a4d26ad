-- Ten costliest drugs among the fifteen most used, with the total of the fifteen.
WITH t90 AS (SELECT * FROM (SELECT DISTINCT ON (mar_id) * FROM doses)
        WHERE scheduled_datetime >= (SELECT max(scheduled_datetime) FROM doses) - INTERVAL 90 DAY),
top AS (SELECT m.medication_id, m.drug_name, m.drug_class, count(*) AS doses,
               CAST(sum(CAST(round(CAST(m.cost_per_unit AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost
        FROM t90 JOIN medications m ON m.medication_id = t90.medication_id
        GROUP BY 1, 2, 3 ORDER BY doses DESC, medication_id LIMIT 15)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, medication_id) AS INTEGER) AS cost_rank,
         medication_id, drug_name, total_cost,
         CAST(sum(total_cost) OVER () AS DECIMAL(28, 2)) AS top15_total_cost
  FROM top) WHERE cost_rank <= 10
