-- Each paid line against the lowest and highest negotiated rate of its provider and procedure.
WITH b AS (
  SELECT provider_id, procedure_code, MIN(rate) AS lowest_rate, MAX(rate) AS highest_rate
  FROM resolved_rates GROUP BY provider_id, procedure_code
),
x AS (
  SELECT l.line_id, l.provider_id, l.procedure_code, l.paid_qty, l.paid_amount, b.lowest_rate, b.highest_rate,
    ROUND(l.paid_qty * b.lowest_rate, 2) AS least, ROUND(l.paid_qty * b.highest_rate, 2) AS most,
    COALESCE(b.lowest_rate IS NOT NULL AND l.paid_amount IS NOT NULL AND l.paid_qty > 0, FALSE) AS checked
  FROM paid_claim_lines l
  LEFT JOIN b ON b.provider_id IS NOT DISTINCT FROM l.provider_id AND b.procedure_code IS NOT DISTINCT FROM l.procedure_code
)
SELECT line_id, provider_id, procedure_code, paid_qty, paid_amount, lowest_rate, highest_rate,
  CASE WHEN NOT checked THEN 'UNCHECKED' WHEN paid_amount < least THEN 'BELOW'
    WHEN paid_amount > most THEN 'ABOVE' ELSE 'WITHIN' END AS verdict,
  CAST(CASE WHEN NOT checked THEN NULL WHEN paid_amount > most THEN paid_amount - most ELSE 0 END AS DECIMAL(28,2)) AS overpaid
FROM x
