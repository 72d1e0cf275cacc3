-- Row-weighted mean rate per procedure over providers with no billing row.
SELECT procedure_code, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS rate_without_production
FROM resolved_rates r
WHERE NOT EXISTS (SELECT 1 FROM billing_summary b WHERE b.provider_id = r.provider_id)
GROUP BY procedure_code
