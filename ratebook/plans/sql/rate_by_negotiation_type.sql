-- Row- and provider-weighted mean rate per negotiation type.
WITH pm AS (SELECT negotiation_type, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m, COUNT(*) AS n
            FROM resolved_rates GROUP BY ALL)
SELECT negotiation_type,
  SUM(m * n) / SUM(n) AS negotiated_rate, AVG(m) AS network_mean, COUNT(*) AS providers, SUM(n) AS rate_rows
FROM pm GROUP BY negotiation_type
