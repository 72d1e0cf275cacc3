-- Network mean, minimum and maximum of provider means per provider state and procedure.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id)
SELECT p.state, pm.procedure_code, COUNT(*) AS providers, AVG(pm.m) AS network_mean, MIN(pm.m) AS network_min, MAX(pm.m) AS network_max
FROM pm LEFT JOIN providers p ON p.provider_id = pm.provider_id
GROUP BY p.state, pm.procedure_code
