-- Providers above the network mean for procedures they bill, with the excess over billed volume.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m,
              CAST(SUM(rate) * 1000000 AS HUGEINT) AS s_micro, COUNT(*) AS n
            FROM resolved_rates GROUP BY procedure_code, provider_id),
st AS (SELECT procedure_code, AVG(m) AS mean FROM pm GROUP BY procedure_code),
v AS (SELECT provider_id, procedure_code, SUM(paid_qty) AS visits FROM billing_summary GROUP BY provider_id, procedure_code)
SELECT pm.procedure_code, pm.provider_id, pm.m AS provider_rate, st.mean AS network_mean,
  CAST(v.visits AS DECIMAL(28,2)) AS visits, (pm.m - st.mean) * CAST(v.visits AS DOUBLE) AS excess
FROM pm JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code
JOIN v ON v.provider_id = pm.provider_id AND v.procedure_code IS NOT DISTINCT FROM pm.procedure_code
WHERE pm.m > st.mean + 1e-9 * abs(st.mean) AND v.visits > 0
