-- Per contract of tiers 1, 2, 4 and 5 and per unit kind: versions, current versions and status.
WITH c AS (SELECT DISTINCT contract_id, fee_table_id, cost_table_id, film_table_id FROM rate_contracts WHERE tier IN (1, 2, 4, 5)),
k AS (
  SELECT contract_id, 'FEE' AS unit_kind, fee_table_id AS table_id FROM c
  UNION ALL SELECT contract_id, 'COST', cost_table_id FROM c
  UNION ALL SELECT contract_id, 'FILM', film_table_id FROM c
),
v AS (
  SELECT table_id, unit_kind, COUNT(*) AS versions,
    COUNT(*) FILTER (WHERE valid_to IS NULL OR valid_to > TIMESTAMP '2024-11-15 12:00:00') AS current
  FROM unit_values GROUP BY table_id, unit_kind
)
SELECT k.contract_id, k.unit_kind, COALESCE(v.versions, 0) AS versions, COALESCE(v.current, 0) AS current,
  CASE WHEN k.table_id IS NULL OR NOT EXISTS (SELECT 1 FROM unit_tables t WHERE t.table_id = k.table_id) THEN 'NO_TABLE'
       WHEN COALESCE(v.versions, 0) = 0 THEN 'NO_VERSIONS'
       WHEN COALESCE(v.current, 0) = 0 THEN 'ALL_EXPIRED'
       ELSE 'CURRENT' END AS status
FROM k LEFT JOIN v ON v.table_id = k.table_id AND v.unit_kind = k.unit_kind
