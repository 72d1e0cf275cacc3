-- The ten providers paid most, ties by id, with volume and exact mean resolved rate.
WITH paid AS (
  SELECT provider_id, SUM(paid_amount) AS paid, SUM(paid_qty) AS visits
  FROM billing_summary WHERE provider_id IS NOT NULL GROUP BY provider_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY paid DESC, provider_id ASC) AS rk FROM paid
), mean_rate AS (
  SELECT provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS mean_rate FROM resolved_rates GROUP BY provider_id
)
SELECT CAST(r.rk AS INTEGER) AS rank, r.provider_id, p.provider_name,
  CAST(r.paid AS DECIMAL(28,2)) AS paid, CAST(r.visits AS DECIMAL(28,2)) AS visits, m.mean_rate
FROM ranked r
LEFT JOIN providers p ON p.provider_id = r.provider_id
LEFT JOIN mean_rate m ON m.provider_id = r.provider_id
WHERE r.rk <= 10
