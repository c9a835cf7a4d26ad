-- Thirty-day workload of each active nurse, one row per ward of their department.
WITH n AS (SELECT staff_id, role, department FROM staff
           WHERE is_active AND role IN ('Registered Nurse', 'Licensed Practical Nurse')),
a AS (SELECT recorded_by_staff_id AS staff_id, count(DISTINCT activity_id) AS assessments,
             count(DISTINCT activity_date) AS days
      FROM activities WHERE recorded_datetime >= TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1),
d AS (SELECT administered_by_staff_id AS staff_id, count(DISTINCT mar_id) AS doses
      FROM doses WHERE administered_datetime >= TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1),
v AS (SELECT recorded_by_staff_id AS staff_id, count(DISTINCT vital_id) AS readings
      FROM vitals WHERE recorded_datetime >= TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1)
SELECT n.staff_id, n.role, n.department, w.ward_name,
       CAST(coalesce(a.assessments, 0) AS BIGINT) AS assessments,
       CAST(coalesce(a.days, 0) AS BIGINT) AS assessment_days,
       CAST(coalesce(d.doses, 0) AS BIGINT) AS doses,
       CAST(coalesce(v.readings, 0) AS BIGINT) AS readings
FROM n LEFT JOIN a ON a.staff_id = n.staff_id LEFT JOIN d ON d.staff_id = n.staff_id
LEFT JOIN v ON v.staff_id = n.staff_id LEFT JOIN wards w ON w.department = n.department
