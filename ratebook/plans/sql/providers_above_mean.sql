-- Providers strictly above the network mean per procedure.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id), st AS (SELECT procedure_code, COUNT(*) AS providers, MIN(m) AS mn, AVG(m) AS mean, MEDIAN(m) AS med, MAX(m) AS mx FROM pm GROUP BY procedure_code)
SELECT st.procedure_code,
  COUNT(*) FILTER (WHERE pm.m > st.mean + 1e-9 * abs(st.mean)) AS above_mean
FROM pm JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code
GROUP BY st.procedure_code
