-- Row- and provider-weighted mean rate per provider state.
WITH r AS (SELECT r.*, p.state FROM resolved_rates r LEFT JOIN providers p ON p.provider_id = r.provider_id),
pm AS (SELECT state, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM r GROUP BY ALL)
SELECT s.state, s.negotiated_rate, t.network_mean, t.providers
FROM (SELECT state, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS negotiated_rate FROM r GROUP BY state) s
JOIN (SELECT state, AVG(m) AS network_mean, COUNT(*) AS providers FROM pm GROUP BY state) t
  ON s.state IS NOT DISTINCT FROM t.state
