-- Row-weighted mean rate per procedure.
SELECT procedure_code, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS negotiated_rate
FROM resolved_rates GROUP BY procedure_code
