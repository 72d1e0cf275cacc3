-- Row- and provider-weighted mean rate per care regime.
WITH pm AS (SELECT regime, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY ALL)
SELECT s.regime, s.negotiated_rate, t.network_mean, t.providers
FROM (SELECT regime, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS negotiated_rate FROM resolved_rates GROUP BY regime) s
JOIN (SELECT regime, AVG(m) AS network_mean, COUNT(*) AS providers FROM pm GROUP BY regime) t
  ON s.regime IS NOT DISTINCT FROM t.regime
