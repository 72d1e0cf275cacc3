-- Tier 4 priced itemised contracts before the consultation fallback.
SELECT DISTINCT c.provider_id, pr.procedure_code,
  CASE WHEN pr.procedure_code = '1.01.01.012' THEN c.occupation END AS occupation,
  c.max_age, CAST(NULL AS VARCHAR) AS regime, 4 AS priority,
  CAST(c.fee_qty * COALESCE(f.unit_value, 1) * COALESCE(c.fee_pct, 100) * 0.01
     + c.cost_qty * COALESCE(k.unit_value, 1) * COALESCE(c.cost_pct, 100) * 0.01
     + c.film_qty * COALESCE(m.unit_value, 1) * COALESCE(c.film_pct, 100) * 0.01 AS DECIMAL(18,6)) AS rate
FROM rate_contracts c
JOIN procedures pr ON pr.procedure_id = c.procedure_id
JOIN providers p ON p.provider_id = c.provider_id
LEFT JOIN unit_values f ON f.table_id = c.fee_table_id
LEFT JOIN unit_values k ON k.table_id = c.cost_table_id
LEFT JOIN unit_values m ON m.table_id = c.film_table_id
WHERE c.tier = 4 AND c.valid_from IS NOT NULL AND c.valid_to IS NULL
  AND p.accredited_at IS NOT NULL AND p.category IN (1, 2, 3, 16)
  AND (f.valid_to IS NULL OR f.valid_to > TIMESTAMP '2024-11-15 12:00:00')
  AND (k.valid_to IS NULL OR k.valid_to > TIMESTAMP '2024-11-15 12:00:00')
  AND (m.valid_to IS NULL OR m.valid_to > TIMESTAMP '2024-11-15 12:00:00')
