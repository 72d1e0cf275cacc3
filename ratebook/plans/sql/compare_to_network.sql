-- Each provider mean against the network mean.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id), st AS (SELECT procedure_code, COUNT(*) AS providers, MIN(m) AS mn, AVG(m) AS mean, MEDIAN(m) AS med, MAX(m) AS mx FROM pm GROUP BY procedure_code)
SELECT pm.procedure_code, pm.provider_id, pm.m AS provider_rate, st.mean AS network_mean,
  CASE WHEN pm.m > st.mean + 1e-9 * abs(st.mean) THEN 'ABOVE'
       WHEN pm.m < st.mean - 1e-9 * abs(st.mean) THEN 'BELOW' ELSE 'EQUAL' END AS position
FROM pm JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code
