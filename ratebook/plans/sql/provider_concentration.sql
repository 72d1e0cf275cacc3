-- Per procedure: providers with positive paid totals, the largest share and the sum of squared shares.
WITH t AS (SELECT procedure_code, provider_id, SUM(paid_amount) AS paid FROM billing_summary GROUP BY procedure_code, provider_id),
p AS (SELECT * FROM t WHERE paid > 0),
s AS (SELECT procedure_code, CAST(paid AS DOUBLE) / CAST(SUM(paid) OVER (PARTITION BY procedure_code) AS DOUBLE) AS share FROM p)
SELECT procedure_code, COUNT(*) AS providers, MAX(share) AS top_share, SUM(share * share) AS hhi
FROM s GROUP BY procedure_code
