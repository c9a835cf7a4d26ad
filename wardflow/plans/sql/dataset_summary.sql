-- One-row profile of the loaded data.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT (SELECT count(*) FROM patients) AS patients_rows, (SELECT count(*) FROM staff) AS staff_rows,
       (SELECT count(*) FROM admissions) AS admissions_rows, (SELECT count(*) FROM doses) AS doses_rows,
       (SELECT count(*) FROM vitals) AS vitals_rows, (SELECT count(*) FROM activities) AS activities_rows,
       (SELECT count(*) FROM procedures) AS procedures_rows,
       (SELECT ((200 * (SELECT count(*) FROM s) + count(DISTINCT patient_id))
                // (2 * count(DISTINCT patient_id))) / 100 FROM patients) AS stays_per_patient,
       (SELECT sign(sum(length_of_stay)) * ((20 * abs(sum(length_of_stay)) + count(length_of_stay))
                // (2 * count(length_of_stay))) / 10 FROM s) AS mean_los,
       (SELECT ((2000 * count(*) FILTER (WHERE is_readmission) + count(*)) // (2 * count(*))) / 10 FROM s)
         AS readmission_rate
