-- Length-of-stay statistics per discharge month over twelve calendar months.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1)
SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS month, count(*) AS discharges,
       CASE WHEN count(length_of_stay) > 0 THEN sign(sum(length_of_stay))
            * ((20 * abs(sum(length_of_stay)) + count(length_of_stay))
               // (2 * count(length_of_stay))) / 10 END AS avg_los,
       round(stddev_samp(length_of_stay), 1) AS stddev_los,
       min(length_of_stay) AS min_los, max(length_of_stay) AS max_los
FROM s WHERE discharge_date >= DATE '2024-12-31'
GROUP BY 1
