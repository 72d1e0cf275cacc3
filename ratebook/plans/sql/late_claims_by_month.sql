-- Paid lines per service month and those received more than 60 days after service.
WITH l AS (
  SELECT p.year, p.month, p.paid_amount, e.service_at, c.received_at
  FROM paid_claim_lines p
  JOIN enrich_claim_lines e ON e.line_id = p.line_id
  JOIN (SELECT DISTINCT claim_id, received_at FROM claims) c ON c.claim_id = e.claim_id
)
SELECT year, month, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE received_at > service_at + INTERVAL 60 DAY) AS late_lines,
  CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS paid_amount,
  CAST(COALESCE(SUM(paid_amount) FILTER (WHERE received_at > service_at + INTERVAL 60 DAY), 0) AS DECIMAL(28,2)) AS late_paid
FROM l GROUP BY year, month
