-- Mean of provider means per procedure.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id), st AS (SELECT procedure_code, COUNT(*) AS providers, MIN(m) AS mn, AVG(m) AS mean, MEDIAN(m) AS med, MAX(m) AS mx FROM pm GROUP BY procedure_code)
SELECT procedure_code, mean AS network_mean, providers FROM st
