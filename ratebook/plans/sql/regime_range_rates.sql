-- Tier 2 candidate rates at the default evaluation instant.
SELECT DISTINCT provider_id, procedure_code, CAST(NULL AS VARCHAR) AS occupation,
  CAST(NULL AS INTEGER) AS max_age, regime, 2 AS priority, CAST(raw AS DECIMAL(18,6)) AS rate,
  'ADULTO' AS age_band
FROM (
  SELECT c.provider_id, pr.procedure_code, CASE c.regime_code WHEN 1 THEN 'AMBULATORIAL' WHEN 2 THEN 'DOMICILIAR' WHEN 3 THEN 'INTERNAÇÃO HOSPITALAR' WHEN 4 THEN 'INTERNAÇÃO EM CASA' WHEN 5 THEN 'HOSPITAL DIA' END AS regime,
    i.fee_qty * COALESCE(f.unit_value, 1) * c.fee_pct * 0.01
    + i.cost_qty * COALESCE(k.unit_value, 1) * c.cost_pct * 0.01
    + i.film_qty * COALESCE(m.unit_value, 1) * c.film_pct * 0.01 AS raw
  FROM rate_contracts c
  JOIN providers p ON p.provider_id = c.provider_id
  JOIN price_list_items i ON i.price_list_id = c.price_list_id
  JOIN procedures pr ON pr.procedure_id = i.procedure_id
    AND pr.procedure_code BETWEEN c.code_from AND c.code_to
  JOIN unit_tables ft ON ft.table_id = c.fee_table_id
  JOIN unit_values f ON f.table_id = ft.table_id
  JOIN unit_tables kt ON kt.table_id = c.cost_table_id
  JOIN unit_values k ON k.table_id = kt.table_id
  JOIN unit_tables mt ON mt.table_id = c.film_table_id
  JOIN unit_values m ON m.table_id = mt.table_id
  WHERE c.tier = 2 AND c.valid_from IS NOT NULL AND (c.valid_to IS NULL OR c.valid_to > TIMESTAMP '2024-11-15 12:00:00')
    AND p.accredited_at IS NOT NULL AND p.category IN (1, 2, 3, 16)
    AND (f.valid_to IS NULL OR f.valid_to > TIMESTAMP '2024-11-15 12:00:00')
    AND (k.valid_to IS NULL OR k.valid_to > TIMESTAMP '2024-11-15 12:00:00')
    AND (m.valid_to IS NULL OR m.valid_to > TIMESTAMP '2024-11-15 12:00:00')
) x
WHERE raw > 0
