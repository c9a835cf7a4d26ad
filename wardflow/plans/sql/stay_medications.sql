-- Medication chart of each stay over the last three days.
WITH st AS (SELECT DISTINCT ON (staff_id) staff_id, first_name || ' ' || last_name AS nm FROM staff)
SELECT d.admission_id, d.mar_id, m.drug_name, m.dosage_form, d.dosage, d.route, d.status,
       d.scheduled_datetime, d.administered_datetime, d.reason_if_not_given, st.nm AS given_by,
       strftime(d.scheduled_datetime, '%Y-%m-%d') AS scheduled_day,
       strftime(d.scheduled_datetime, '%H:%M') AS scheduled_time
FROM (SELECT DISTINCT ON (mar_id) * FROM doses) d
JOIN medications m ON m.medication_id = d.medication_id
LEFT JOIN st ON st.staff_id = d.administered_by_staff_id
WHERE d.scheduled_datetime >= TIMESTAMP '2025-12-28 00:00:00'
