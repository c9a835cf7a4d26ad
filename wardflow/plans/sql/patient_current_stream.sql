-- Current contact and insurance details per registered patient.
WITH reg AS (SELECT DISTINCT ON (patient_id) * FROM patients WHERE patient_id IS NOT NULL),
c AS (SELECT DISTINCT ON (c.patient_id) c.* FROM patient_changes c JOIN reg r ON r.patient_id = c.patient_id
      WHERE c.changed_at >= CAST(r.effective_date AS TIMESTAMP)
      ORDER BY c.patient_id, c.changed_at DESC, c.change_id DESC)
SELECT r.patient_id,
       CASE WHEN c.change_id IS NULL THEN r.address ELSE c.address END AS address,
       CASE WHEN c.change_id IS NULL THEN r.city ELSE c.city END AS city,
       CASE WHEN c.change_id IS NULL THEN r.state ELSE c.state END AS state,
       CASE WHEN c.change_id IS NULL THEN r.zip_code ELSE c.zip_code END AS zip_code,
       CASE WHEN c.change_id IS NULL THEN r.phone ELSE c.phone END AS phone,
       CASE WHEN c.change_id IS NULL THEN r.insurance_provider ELSE c.insurance_provider END AS insurance_provider,
       c.changed_at AS last_changed_at
FROM reg r LEFT JOIN c ON c.patient_id = r.patient_id
