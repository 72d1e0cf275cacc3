-- Paid price per unit against the mean negotiated rate, per provider and procedure, on matched keys.
WITH g AS (
  SELECT provider_id, procedure_code, SUM(paid_qty) AS q, SUM(paid_amount) AS a, AVG(CAST(mean_rate AS DOUBLE)) AS negotiated
  FROM link_facts WHERE match_status = 'BOTH' GROUP BY provider_id, procedure_code
)
SELECT provider_id, procedure_code, CAST(q AS DECIMAL(38,2)) AS paid_qty, CAST(a AS DECIMAL(38,2)) AS paid_amount,
  CASE WHEN q = 0 THEN NULL ELSE CAST(a AS DOUBLE) / CAST(q AS DOUBLE) END AS unit_paid,
  negotiated,
  CASE WHEN q = 0 THEN NULL ELSE CAST(a AS DOUBLE) / CAST(q AS DOUBLE) END - negotiated AS gap
FROM g
