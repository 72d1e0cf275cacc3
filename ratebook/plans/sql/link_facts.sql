-- Billing beside the negotiated rate on the rate key, unmatched rows kept.
WITH r AS (
  SELECT provider_id, procedure_code, occupation_norm, age_band, SUM(rate) AS s, COUNT(*) AS n
  FROM resolved_rates GROUP BY ALL
), b AS (
  SELECT b.provider_id, b.procedure_code, COALESCE(m.occupation_norm, b.occupation) AS occupation_norm,
    b.age_band, SUM(b.paid_qty) AS q, SUM(b.paid_amount) AS a, 1 AS present
  FROM billing_summary b LEFT JOIN occupation_map m ON m.occupation = b.occupation
  GROUP BY ALL
)
SELECT COALESCE(r.provider_id, b.provider_id) AS provider_id,
  COALESCE(r.procedure_code, b.procedure_code) AS procedure_code,
  COALESCE(r.occupation_norm, b.occupation_norm) AS occupation_norm,
  COALESCE(r.age_band, b.age_band) AS age_band,
  CAST(CAST((2 * CAST(r.s * 1000000 AS HUGEINT) + r.n) // (2 * r.n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6)) AS mean_rate,
  r.n AS rate_rows, CAST(b.q AS DECIMAL(28,2)) AS paid_qty, CAST(b.a AS DECIMAL(28,2)) AS paid_amount,
  CASE WHEN r.n IS NOT NULL AND b.present IS NOT NULL THEN 'BOTH'
       WHEN r.n IS NOT NULL THEN 'RATE_ONLY' ELSE 'BILLING_ONLY' END AS match_status
FROM r FULL JOIN b ON r.provider_id IS NOT DISTINCT FROM b.provider_id
  AND r.procedure_code IS NOT DISTINCT FROM b.procedure_code
  AND r.occupation_norm IS NOT DISTINCT FROM b.occupation_norm
  AND r.age_band IS NOT DISTINCT FROM b.age_band
