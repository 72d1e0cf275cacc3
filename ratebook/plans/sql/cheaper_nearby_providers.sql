-- Billed provider and procedure pairs against every cheaper active provider of their city.
WITH v AS (
  SELECT provider_id, procedure_code, CAST(SUM(paid_qty) AS DECIMAL(28,2)) AS paid_qty
  FROM billing_summary GROUP BY provider_id, procedure_code HAVING SUM(paid_qty) > 0
), r AS (
  SELECT r.procedure_code, r.provider_id, r.provider_rate, e.tier5,
    nullif(upper(trim(p.state)), '') AS state, nullif(upper(trim(p.city)), '') AS city
  FROM provider_rates r JOIN providers p ON p.provider_id = r.provider_id
  JOIN eligible_providers e ON e.provider_id = r.provider_id
)
SELECT v.procedure_code, v.provider_id, v.paid_qty, r.provider_rate, COUNT(o.provider_id) AS alternatives,
  arg_min(o.provider_id, (o.provider_rate, o.provider_id)) AS cheapest_provider_id, MIN(o.provider_rate) AS cheapest_rate,
  CAST(COALESCE(CAST(v.paid_qty AS DECIMAL(19,2)) * CAST(r.provider_rate - MIN(o.provider_rate) AS DECIMAL(18,6)), 0) AS DECIMAL(38,8)) AS saving
FROM v JOIN r ON r.provider_id = v.provider_id AND r.procedure_code = v.procedure_code
LEFT JOIN r o ON o.procedure_code = r.procedure_code AND o.state = r.state AND o.city = r.city
  AND o.tier5 AND o.provider_rate > 0 AND o.provider_rate < r.provider_rate
GROUP BY v.procedure_code, v.provider_id, v.paid_qty, r.provider_rate
