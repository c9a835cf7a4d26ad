-- Care episodes: a stay within 30 days of the episode's latest discharge joins it.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
st AS (SELECT * FROM s WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
       AND (discharge_date IS NULL OR discharge_date >= admission_date)),
o AS (SELECT *, max(coalesce(discharge_date, DATE '9999-12-31')) OVER (
          PARTITION BY patient_id ORDER BY admission_date, admission_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
      FROM st),
f AS (SELECT *, CASE WHEN prior_end IS NULL OR admission_date - prior_end > 30 THEN 1 ELSE 0 END AS opens FROM o),
e AS (SELECT *, CAST(sum(opens) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS ep FROM f)
SELECT patient_id, ep AS episode_no, arg_min(admission_id, (admission_date, admission_id)) AS first_admission_id,
       count(*) AS stays, min(admission_date) AS start_date,
       CASE WHEN count(*) = count(discharge_date) THEN max(discharge_date) END AS end_date,
       CAST(sum(length_of_stay) AS BIGINT) AS total_los
FROM e GROUP BY 1, 2
