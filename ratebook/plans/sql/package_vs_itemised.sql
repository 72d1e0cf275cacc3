-- Packages in force beside what their items would cost if there were no packages.
WITH c AS (
  SELECT DISTINCT c.contract_id, c.provider_id, c.package_items
  FROM rate_contracts c JOIN eligible_providers e ON e.provider_id = c.provider_id
  WHERE c.tier = 3 AND e.tier3 AND c.valid_from IS NOT NULL AND (c.valid_to IS NULL OR c.valid_to > TIMESTAMP '2024-11-15 12:00:00')
), i AS (
  SELECT contract_id, provider_id, UNNEST(package_items) AS item, generate_subscripts(package_items, 1) AS position
  FROM c WHERE len(package_items) > 0
), p AS (
  SELECT i.contract_id, i.provider_id, i.position, pr.procedure_code,
    ROUND(i.item.fee_qty * f.unit_value + i.item.cost_qty * k.unit_value, 2) AS rate
  FROM i JOIN procedures pr ON pr.procedure_id = i.item.generated_procedure_id
  JOIN unit_values f ON f.table_id = i.item.fee_table_id AND f.valid_to IS NULL
  JOIN unit_values k ON k.table_id = i.item.cost_table_id AND k.valid_to IS NULL
), e AS (
  SELECT contract_id, provider_id, position, procedure_code, CAST(SUM(rate) AS DECIMAL(28,6)) AS s, COUNT(*) AS n
  FROM p WHERE rate IS NOT NULL GROUP BY ALL
), o AS (
  SELECT c.provider_id, c.procedure_code, c.rate, c.priority, MIN(c.priority) OVER (PARTITION BY c.provider_id, c.procedure_code) AS mp
  FROM candidate_rates c LEFT JOIN occupation_map m ON m.occupation = c.occupation
  WHERE c.rate IS NOT NULL AND c.priority <> 3 AND c.age_band = 'ADULTO'
    AND CASE WHEN m.occupation IS NULL THEN c.occupation ELSE m.occupation_norm END IS NULL
), r AS (
  SELECT provider_id, procedure_code, SUM(rate) AS s, COUNT(*) AS n FROM o WHERE priority = mp GROUP BY provider_id, procedure_code
), t AS (
  SELECT e.contract_id, COUNT(*) AS compared_items,
    SUM(CAST(CAST((2 * CAST(e.s * 1000000 AS HUGEINT) + e.n) // (2 * e.n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(28,6))) AS package_total,
    SUM(CAST(CAST((2 * CAST(r.s * 1000000 AS HUGEINT) + r.n) // (2 * r.n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(28,6))) AS itemised_total
  FROM e JOIN r ON r.provider_id = e.provider_id AND r.procedure_code = e.procedure_code GROUP BY e.contract_id
)
SELECT c.contract_id, c.provider_id, COALESCE(len(c.package_items), 0) AS items, COALESCE(t.compared_items, 0) AS compared_items,
  CAST(t.package_total AS DECIMAL(28,6)) AS package_total, CAST(t.itemised_total AS DECIMAL(28,6)) AS itemised_total,
  CAST(t.package_total - t.itemised_total AS DECIMAL(28,6)) AS difference
FROM c LEFT JOIN t ON t.contract_id = c.contract_id
