-- Mean rate of each provider per procedure, rounded half-up to six places.
SELECT procedure_code, provider_id, CAST(CAST((2 * CAST(SUM(rate) * 1000000 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6)) AS provider_rate, COUNT(*) AS rate_rows
FROM resolved_rates GROUP BY procedure_code, provider_id
