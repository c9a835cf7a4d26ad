-- Latest version of each stay.
SELECT * FROM admissions WHERE admission_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1
