-- Paid sums of the twelve closed months, grown by the factors of the delays still ahead of each.
WITH l AS (
  SELECT e.paid_qty, e.paid_amount, datediff('month', e.service_at, TIMESTAMP '2024-10-01') AS age,
    greatest(COALESCE(datediff('month', e.service_at, c.received_at), 0), 0) AS delay
  FROM enrich_claim_lines e
  JOIN (SELECT DISTINCT claim_id, received_at FROM claims) c ON c.claim_id = e.claim_id
  JOIN eligible_providers p ON p.provider_id = e.provider_id AND p.billing
  WHERE (e.paid_qty > 0 OR e.paid_amount > 0) AND e.status = 4 AND NOT e.is_resubmission AND e.regime_code IS NOT NULL
    AND e.grade_type IS NOT NULL AND upper(rtrim(e.grade_type)) NOT IN ('MATERIAIS', 'MEDICAMENTOS')
    AND e.service_at < TIMESTAMP '2024-11-01' AND (c.received_at IS NULL OR c.received_at < TIMESTAMP '2024-11-01')
), d AS (SELECT UNNEST(generate_series(1, (SELECT MAX(age) FROM l))) AS d),
f AS (
  SELECT d.d,
    SUM(paid_qty) FILTER (WHERE delay <= d) AS q1, SUM(paid_qty) FILTER (WHERE delay < d) AS q0,
    SUM(paid_amount) FILTER (WHERE delay <= d) AS a1, SUM(paid_amount) FILTER (WHERE delay < d) AS a0
  FROM d JOIN l ON l.age >= d.d GROUP BY d.d
), g AS (
  SELECT d, CASE WHEN q1 > 0 AND q0 > 0 THEN CAST(q1 AS DOUBLE) / CAST(q0 AS DOUBLE) ELSE 1 END AS fq,
    CASE WHEN a1 > 0 AND a0 > 0 THEN CAST(a1 AS DOUBLE) / CAST(a0 AS DOUBLE) ELSE 1 END AS fa
  FROM f
), m AS (SELECT UNNEST(generate_series(0, 11)) AS age),
s AS (
  SELECT m.age, COALESCE(SUM(paid_qty), 0) AS q, COALESCE(SUM(paid_amount), 0) AS a FROM m LEFT JOIN l ON l.age = m.age GROUP BY m.age
)
SELECT CAST(year(TIMESTAMP '2024-10-01' - to_months(CAST(s.age AS INTEGER))) AS INTEGER) AS year,
  CAST(month(TIMESTAMP '2024-10-01' - to_months(CAST(s.age AS INTEGER))) AS INTEGER) AS month,
  CAST(s.q AS DECIMAL(28,2)) AS paid_qty,
  CAST(s.q AS DOUBLE) * COALESCE((SELECT product(fq) FROM g WHERE g.d > s.age), 1) AS forecast_qty,
  CAST(s.a AS DECIMAL(28,2)) AS paid_amount,
  CAST(s.a AS DOUBLE) * COALESCE((SELECT product(fa) FROM g WHERE g.d > s.age), 1) AS forecast_amount
FROM s
