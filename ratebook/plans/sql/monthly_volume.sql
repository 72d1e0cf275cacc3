-- Paid quantity and amount in each of the twelve closed months before 2024-11-15, zero when empty.
WITH months AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(DATE '2023-11-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS d)
)
SELECT m.year, m.month,
  CAST(COALESCE(SUM(b.paid_qty), 0) AS DECIMAL(28,2)) AS visits,
  CAST(COALESCE(SUM(b.paid_amount), 0) AS DECIMAL(28,2)) AS paid
FROM months m LEFT JOIN billing_summary b ON b.year = m.year AND b.month = m.month
GROUP BY m.year, m.month
