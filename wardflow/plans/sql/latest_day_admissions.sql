-- Stays admitted on the latest admission date.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT max(admission_date) AS latest_date,
       count(*) FILTER (WHERE admission_date = (SELECT max(admission_date) FROM s)) AS admissions
FROM s
