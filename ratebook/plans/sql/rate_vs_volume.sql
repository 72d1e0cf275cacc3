-- Per priced provider: mean rate and rate rows beside billed volume and amount.
WITH r AS (SELECT provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS mean_rate, COUNT(*) AS rate_rows FROM resolved_rates GROUP BY provider_id),
b AS (SELECT provider_id, SUM(paid_qty) AS visits, SUM(paid_amount) AS paid FROM billing_summary GROUP BY provider_id)
SELECT r.provider_id, r.mean_rate, r.rate_rows,
  CAST(COALESCE(b.visits, 0) AS DECIMAL(28,2)) AS visits, CAST(COALESCE(b.paid, 0) AS DECIMAL(28,2)) AS paid
FROM r LEFT JOIN b ON b.provider_id IS NOT DISTINCT FROM r.provider_id
