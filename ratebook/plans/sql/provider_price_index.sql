-- Volume-weighted price level of each provider over the procedures it prices; the network is 100.
WITH w AS (
  SELECT procedure_code, CAST(SUM(paid_qty) AS DOUBLE) AS weight FROM billing_summary GROUP BY procedure_code HAVING SUM(paid_qty) > 0
), pm AS (
  SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id
), nm AS (SELECT procedure_code, AVG(m) AS mean FROM pm GROUP BY procedure_code)
SELECT pm.provider_id, COUNT(*) AS procedures,
  CASE WHEN SUM(weight * mean) <> 0 THEN 100 * SUM(weight * m) / SUM(weight * mean) END AS price_index,
  SUM(weight) / (SELECT SUM(weight) FROM w) AS volume_share
FROM pm JOIN nm ON nm.procedure_code = pm.procedure_code JOIN w ON w.procedure_code = pm.procedure_code
GROUP BY pm.provider_id
