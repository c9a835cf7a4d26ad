-- All procedures of each stay with catalog name and performer.
WITH st AS (SELECT DISTINCT ON (staff_id) staff_id, first_name || ' ' || last_name AS nm FROM staff)
SELECT p.admission_id, p.procedure_event_id, c.procedure_name, c.procedure_type, p.scheduled_datetime,
       p.actual_datetime, p.duration_minutes, p.outcome, p.notes, st.nm AS performed_by
FROM (SELECT DISTINCT ON (procedure_event_id) * FROM procedures) p
JOIN procedure_catalog c ON c.procedure_id = p.procedure_id
LEFT JOIN st ON st.staff_id = p.performed_by_staff_id
