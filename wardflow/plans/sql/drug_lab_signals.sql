-- Abnormal results within 72 hours after a drug, against the number usual for the test.
WITH labs AS (
  SELECT DISTINCT lab_id, admission_id, test_name, collected_datetime, upper(trim(abnormal_flag)) IN ('HIGH', 'LOW', 'CRITICAL') AS abnormal
  FROM lab_results WHERE collected_datetime IS NOT NULL AND abnormal_flag IS NOT NULL
), given AS (
  SELECT DISTINCT admission_id, generic_name, administered_datetime FROM doses JOIN medications USING (medication_id)
  WHERE upper(trim(status)) = 'GIVEN' AND administered_datetime IS NOT NULL
), usual AS (SELECT test_name, count(*) FILTER (abnormal) / count(*) AS share FROM labs GROUP BY 1),
pairs AS (
  SELECT DISTINCT generic_name, test_name, lab_id, abnormal FROM labs l JOIN given g ON g.admission_id = l.admission_id
   AND g.administered_datetime BETWEEN l.collected_datetime - INTERVAL 72 HOUR AND l.collected_datetime
)
SELECT generic_name, test_name, count(*) AS results, count(*) FILTER (abnormal) AS abnormal, count(*) * any_value(share) AS expected,
       (count(*) FILTER (abnormal) + 0.5) / (count(*) * any_value(share) + 0.5) AS signal
FROM pairs JOIN usual USING (test_name) GROUP BY ALL
