-- Records linked through shared MRN, phone or e-mail, closed transitively.
WITH RECURSIVE p AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
links AS (SELECT patient_id, 'mrn:' || mrn AS k FROM p WHERE mrn IS NOT NULL
          UNION ALL SELECT patient_id, 'phone:' || phone FROM p WHERE phone IS NOT NULL
          UNION ALL SELECT patient_id, 'email:' || lower(trim(email)) FROM p WHERE email IS NOT NULL),
edges AS (SELECT DISTINCT a.patient_id AS x, b.patient_id AS y FROM links a JOIN links b ON a.k = b.k
          WHERE a.patient_id <> b.patient_id),
reach(x, y) AS (SELECT x, x FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y),
c AS (SELECT x AS patient_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY 1)
SELECT * FROM c WHERE cluster_size >= 2
