-- Versioned patient dimension: registration, then every change that alters a tracked value.
WITH reg AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
ch AS (SELECT DISTINCT ON (change_id) c.* FROM patient_changes c JOIN reg r ON r.patient_id = c.patient_id
       WHERE c.changed_at >= CAST(r.effective_date AS TIMESTAMP)),
seq AS (SELECT patient_id, mrn, address, city, state, zip_code, phone, insurance_provider,
               CAST(effective_date AS TIMESTAMP) AS valid_from, 0 AS kind, CAST(NULL AS BIGINT) AS change_id
        FROM reg
        UNION ALL
        SELECT c.patient_id, r.mrn, c.address, c.city, c.state, c.zip_code, c.phone, c.insurance_provider,
               c.changed_at, 1, c.change_id FROM ch c JOIN reg r ON r.patient_id = c.patient_id),
l AS (SELECT *, row_number() OVER w AS rn,
             lag(address) OVER w AS p1, lag(city) OVER w AS p2, lag(state) OVER w AS p3,
             lag(zip_code) OVER w AS p4, lag(phone) OVER w AS p5, lag(insurance_provider) OVER w AS p6
      FROM seq WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from, kind, change_id)),
k AS (SELECT * FROM l WHERE rn = 1 OR address IS DISTINCT FROM p1 OR city IS DISTINCT FROM p2
      OR state IS DISTINCT FROM p3 OR zip_code IS DISTINCT FROM p4 OR phone IS DISTINCT FROM p5
      OR insurance_provider IS DISTINCT FROM p6)
SELECT patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY valid_from, kind, change_id) AS INTEGER) AS version,
       mrn, address, city, state, zip_code, phone, insurance_provider, valid_from,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from, kind, change_id) AS valid_to,
       lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from, kind, change_id) IS NULL AS is_current
FROM k
