-- Tier 1 candidate rates at the default evaluation instant.
SELECT DISTINCT c.provider_id, pr.procedure_code, CAST(NULL AS VARCHAR) AS occupation,
  CAST(NULL AS INTEGER) AS max_age, CASE c.regime_code WHEN 1 THEN 'AMBULATORIAL' WHEN 2 THEN 'DOMICILIAR' WHEN 3 THEN 'INTERNAÇÃO HOSPITALAR' WHEN 4 THEN 'INTERNAÇÃO EM CASA' WHEN 5 THEN 'HOSPITAL DIA' END AS regime, 1 AS priority,
  CAST(c.fee_qty * f.unit_value * c.fee_pct * 0.01
     + c.cost_qty * k.unit_value * c.cost_pct * 0.01
     + c.film_qty * COALESCE(m.unit_value, 0) * c.film_pct * 0.01 AS DECIMAL(18,6)) AS rate,
  'ADULTO' AS age_band
FROM rate_contracts c
JOIN procedures pr ON pr.procedure_id = c.procedure_id
JOIN providers p ON p.provider_id = c.provider_id
LEFT JOIN unit_values f ON f.table_id = c.fee_table_id
LEFT JOIN unit_values k ON k.table_id = c.cost_table_id
LEFT JOIN unit_values m ON m.table_id = c.film_table_id
WHERE c.tier = 1 AND c.valid_from IS NOT NULL AND (c.valid_to IS NULL OR c.valid_to > TIMESTAMP '2024-11-15 12:00:00')
  AND p.accredited_at IS NOT NULL AND p.category IN (1, 2, 3, 16)
  AND (f.valid_to IS NULL OR f.valid_to > TIMESTAMP '2024-11-15 12:00:00')
  AND (k.valid_to IS NULL OR k.valid_to > TIMESTAMP '2024-11-15 12:00:00')
  AND (m.valid_to IS NULL OR m.valid_to > TIMESTAMP '2024-11-15 12:00:00')
