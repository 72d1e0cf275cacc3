-- Paid sums and distinct providers per month and care regime.
SELECT year, month, upper(regime) AS regime,
  CAST(SUM(paid_qty) AS DECIMAL(28,2)) AS paid_qty, CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS paid_amount,
  COUNT(DISTINCT provider_id) AS providers
FROM billing_summary GROUP BY year, month, upper(regime)
