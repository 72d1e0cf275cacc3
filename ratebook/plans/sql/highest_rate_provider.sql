-- Smallest provider name among the providers at the highest mean.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id), st AS (SELECT procedure_code, COUNT(*) AS providers, MIN(m) AS mn, AVG(m) AS mean, MEDIAN(m) AS med, MAX(m) AS mx FROM pm GROUP BY procedure_code)
SELECT st.procedure_code, MIN(p.provider_name) AS provider_name
FROM pm JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code AND pm.m = st.mx
LEFT JOIN providers p ON p.provider_id = pm.provider_id
GROUP BY st.procedure_code
