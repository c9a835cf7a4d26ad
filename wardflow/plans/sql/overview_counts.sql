-- Landing-page headline counts.
SELECT (SELECT count(DISTINCT patient_id) FROM patients) AS total_patients,
       (SELECT count(DISTINCT admission_id) FROM admissions) AS total_admissions,
       (SELECT count(*) FROM staff WHERE is_active) AS active_staff,
       (SELECT CAST(sum(bed_capacity) AS BIGINT) FROM wards) AS total_beds
