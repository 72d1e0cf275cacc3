-- Row-weighted mean rate per procedure over providers with any billing row.
SELECT procedure_code, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS rate_with_production
FROM resolved_rates r
WHERE EXISTS (SELECT 1 FROM billing_summary b WHERE b.provider_id = r.provider_id)
GROUP BY procedure_code
