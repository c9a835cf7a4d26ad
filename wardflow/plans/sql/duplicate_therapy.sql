-- Stays in which different drugs of one class were given at most 24 hours apart: every clashing pair.
WITH given AS (
  SELECT DISTINCT d.mar_id, d.admission_id, d.administered_datetime AS t, m.drug_class, m.generic_name
  FROM doses d JOIN medications m USING (medication_id)
  WHERE upper(trim(d.status)) = 'GIVEN' AND d.administered_datetime IS NOT NULL),
pairs AS (
  SELECT a.admission_id, a.drug_class, a.mar_id, a.generic_name, greatest(a.t, b.t) AS complete
  FROM given a JOIN given b
    ON a.admission_id = b.admission_id AND a.drug_class = b.drug_class AND a.generic_name <> b.generic_name
   AND a.t BETWEEN b.t - INTERVAL 24 HOUR AND b.t + INTERVAL 24 HOUR)
SELECT admission_id, drug_class, count(DISTINCT generic_name) AS drugs, count(DISTINCT mar_id) AS doses,
       min(complete) AS first_clash
FROM pairs GROUP BY ALL
