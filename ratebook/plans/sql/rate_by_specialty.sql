-- Row- and provider-weighted mean rate per specialty of the rated providers.
WITH pm AS (SELECT provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY provider_id),
rs AS (SELECT s.specialty, r.rate FROM resolved_rates r JOIN active_specialties s ON s.provider_id = r.provider_id)
SELECT a.specialty, a.negotiated_rate, b.network_mean, b.providers
FROM (SELECT specialty, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS negotiated_rate FROM rs GROUP BY specialty) a
JOIN (SELECT s.specialty, AVG(pm.m) AS network_mean, COUNT(*) AS providers
      FROM pm JOIN active_specialties s ON s.provider_id = pm.provider_id GROUP BY s.specialty) b
  ON a.specialty IS NOT DISTINCT FROM b.specialty
