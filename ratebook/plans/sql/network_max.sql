-- Highest provider mean per procedure, rounded half-up to six places.
WITH pm AS (SELECT procedure_code, provider_id, SUM(rate) AS s, COUNT(*) AS n FROM resolved_rates GROUP BY ALL),
r AS (SELECT procedure_code, CAST(CAST((2 * CAST(s * 1000000 AS HUGEINT) + n) // (2 * n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6)) AS v FROM pm)
SELECT procedure_code, MAX(v) AS network_max FROM r GROUP BY procedure_code
