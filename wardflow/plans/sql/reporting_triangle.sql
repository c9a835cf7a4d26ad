-- Discharges and revenue per month as known at the end of every month from 2021 to 2025.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT last_day(r.month) AS report_date, d.month AS discharge_month FROM months r JOIN months d ON d.month <= r.month),
known AS (
  SELECT last_day(m.month) AS report_date, a.discharge_date, a.total_charges,
         row_number() OVER (PARTITION BY m.month, a.admission_id ORDER BY a.created_at DESC) AS n
  FROM months m JOIN admissions a ON a.created_at < m.month + INTERVAL 1 MONTH
), sums AS (
  SELECT report_date, CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month, count(*) AS discharges,
         sum(coalesce(CAST(round(CAST(total_charges AS DECIMAL(18, 4)), 2) AS DECIMAL(18, 2)), 0)) AS revenue
  FROM known WHERE n = 1 AND discharge_date IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT report_date, discharge_month, coalesce(discharges, 0) AS discharges, coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue
  FROM grid LEFT JOIN sums USING (report_date, discharge_month)
)
SELECT *, (revenue - lag(revenue) OVER (PARTITION BY discharge_month ORDER BY report_date))::DECIMAL(22, 2) AS revenue_change FROM filled
