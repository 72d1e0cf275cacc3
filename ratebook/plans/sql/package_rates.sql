-- Tier 3 candidate rates at the default evaluation instant.
WITH c AS (
  SELECT c.provider_id, c.package_items
  FROM rate_contracts c JOIN providers p ON p.provider_id = c.provider_id
  WHERE c.tier = 3 AND c.valid_from IS NOT NULL AND (c.valid_to IS NULL OR c.valid_to > TIMESTAMP '2024-11-15 12:00:00')
    AND (p.deaccredited_at IS NULL OR p.deaccredited_at > TIMESTAMP '2024-11-15 12:00:00') AND p.category IN (1, 2, 3, 16)
    AND NOT EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = p.provider_id AND h.hold_kind = 'LEAVE' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
    AND NOT EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = p.provider_id AND h.hold_kind = 'PROCESS' AND h.process_type = 'D' AND h.valid_from < TIMESTAMP '2024-11-15 12:00:00' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
), items AS (
  SELECT provider_id, UNNEST(package_items) AS item FROM c WHERE len(package_items) > 0
  UNION ALL
  SELECT provider_id, NULL AS item FROM c WHERE package_items IS NULL OR len(package_items) = 0
)
SELECT DISTINCT i.provider_id, pr.procedure_code, CAST(NULL AS VARCHAR) AS occupation,
  CAST(NULL AS INTEGER) AS max_age, CAST(NULL AS VARCHAR) AS regime, 3 AS priority,
  CAST(ROUND(i.item.fee_qty * f.unit_value + i.item.cost_qty * k.unit_value, 2) AS DECIMAL(18,6)) AS rate,
  'ADULTO' AS age_band
FROM items i
LEFT JOIN procedures pr ON pr.procedure_id = i.item.generated_procedure_id
LEFT JOIN unit_values f ON f.table_id = i.item.fee_table_id
LEFT JOIN unit_values k ON k.table_id = i.item.cost_table_id
WHERE f.valid_to IS NULL AND k.valid_to IS NULL
