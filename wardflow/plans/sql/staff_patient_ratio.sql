-- Active staff per active patient in each department found in staff or wards.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
dep AS (SELECT department FROM staff UNION SELECT department FROM wards),
st AS (SELECT department, count(*) AS n FROM staff WHERE is_active GROUP BY 1),
pa AS (SELECT w.department, count(DISTINCT s.patient_id) AS n
       FROM s JOIN wards w ON w.ward_id = s.ward_id
       WHERE s.discharge_date IS NULL OR s.discharge_date >= DATE '2025-12-31' GROUP BY 1)
SELECT dep.department, CAST(coalesce(st.n, 0) AS BIGINT) AS active_staff,
       CAST(coalesce(pa.n, 0) AS BIGINT) AS active_patients,
       CASE WHEN coalesce(pa.n, 0) > 0
            THEN ((200 * coalesce(st.n, 0) + pa.n) // (2 * pa.n)) / 100 END AS staff_per_patient
FROM dep LEFT JOIN st ON st.department = dep.department LEFT JOIN pa ON pa.department = dep.department
WHERE dep.department IS NOT NULL
