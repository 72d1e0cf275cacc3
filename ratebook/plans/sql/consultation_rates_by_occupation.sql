-- Network statistics of provider mean consultation rates per normalised occupation.
WITH pm AS (
  SELECT occupation_norm, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m
  FROM resolved_rates WHERE procedure_code = '1.01.01.012' GROUP BY occupation_norm, provider_id
)
SELECT occupation_norm, COUNT(*) AS providers, AVG(m) AS network_mean, MIN(m) AS network_min, MAX(m) AS network_max
FROM pm GROUP BY occupation_norm
