-- Each stay's bill against its procedures and given drugs, money in cents per source row.
WITH bills AS (
  SELECT a.admission_id, CAST(round(CAST(a.charges AS DECIMAL(18, 4)), 2) AS DECIMAL(12, 2)) AS billed,
         coalesce(p.total, 0)::DECIMAL(22, 2) AS procedure_charges, coalesce(d.total, 0)::DECIMAL(22, 2) AS drug_cost
  FROM (SELECT admission_id, total_charges AS charges FROM admissions QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1) a
  LEFT JOIN (SELECT admission_id, sum(CAST(round(CAST(procedure_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS total
             FROM (SELECT DISTINCT procedure_event_id, admission_id, procedure_charges FROM procedures) GROUP BY 1) p ON p.admission_id = a.admission_id
  LEFT JOIN (SELECT admission_id, sum(CAST(round(CAST(cost_per_unit AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2))) AS total
             FROM (SELECT DISTINCT mar_id, admission_id, medication_id FROM doses WHERE upper(trim(status)) = 'GIVEN')
             JOIN medications USING (medication_id) GROUP BY 1) d ON d.admission_id = a.admission_id
)
SELECT *, (billed - procedure_charges - drug_cost)::DECIMAL(22, 2) AS remainder, billed - procedure_charges - drug_cost < 0 AS underbilled FROM bills
