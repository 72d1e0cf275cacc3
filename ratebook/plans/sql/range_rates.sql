-- Tier 5 candidate rates at the default evaluation instant.
SELECT DISTINCT c.provider_id, pr.procedure_code, CAST(NULL AS VARCHAR) AS occupation,
  CAST(NULL AS INTEGER) AS max_age, CAST(NULL AS VARCHAR) AS regime, 5 AS priority,
  CAST(i.fee_qty * COALESCE(f.unit_value, 1) * c.fee_pct * 0.01
     + i.cost_qty * COALESCE(k.unit_value, 1) * c.cost_pct * 0.01
     + i.film_qty * COALESCE(m.unit_value, 1) * c.film_pct * 0.01 AS DECIMAL(18,6)) AS rate,
  'ADULTO' AS age_band
FROM rate_contracts c
JOIN providers p ON p.provider_id = c.provider_id
JOIN price_list_items i ON i.price_list_id = c.price_list_id AND i.valid_to IS NULL
JOIN procedures pr ON pr.procedure_id = i.procedure_id AND pr.inactive = 'N'
  AND pr.procedure_code BETWEEN c.code_from AND c.code_to
LEFT JOIN unit_values f ON f.table_id = c.fee_table_id
LEFT JOIN unit_values k ON k.table_id = c.cost_table_id
LEFT JOIN unit_values m ON m.table_id = c.film_table_id
WHERE c.tier = 5 AND c.valid_to IS NULL
  AND p.accredited_at <= TIMESTAMP '2024-11-15 12:00:00' AND (p.deaccredited_at IS NULL OR p.deaccredited_at > TIMESTAMP '2024-11-15 12:00:00')
  AND (p.blocked_at IS NULL OR p.blocked_at > TIMESTAMP '2024-11-15 12:00:00') AND p.category IN (1, 2, 3, 16)
  AND NOT EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = p.provider_id AND h.hold_kind = 'LEAVE' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
  AND f.valid_to IS NULL AND k.valid_to IS NULL AND m.valid_to IS NULL
