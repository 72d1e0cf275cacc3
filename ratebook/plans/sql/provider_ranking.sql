-- Providers numbered by exact mean rate within each procedure (ties by id), beside the network mean.
WITH pm AS (
  SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m,
    CAST(SUM(rate) * 1000000 AS HUGEINT) * 1000000000000 // COUNT(*) AS exact_key
  FROM resolved_rates GROUP BY procedure_code, provider_id
)
SELECT pm.procedure_code,
  CAST(ROW_NUMBER() OVER (PARTITION BY pm.procedure_code ORDER BY pm.exact_key, pm.provider_id) AS INTEGER) AS rank,
  pm.provider_id, p.provider_name, pm.m AS provider_rate,
  AVG(pm.m) OVER (PARTITION BY pm.procedure_code) AS network_mean
FROM pm LEFT JOIN providers p ON p.provider_id = pm.provider_id
