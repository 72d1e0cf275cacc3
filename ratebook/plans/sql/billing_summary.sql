-- Paid sums per provider, procedure, occupation, age, month and regime.
SELECT provider_id, procedure_code, occupation,
  CASE WHEN age < 18 THEN 'PED' ELSE 'ADULTO' END AS age_band, year, month, regime,
  CAST(SUM(paid_qty) AS DECIMAL(18,2)) AS paid_qty, CAST(SUM(paid_amount) AS DECIMAL(18,2)) AS paid_amount
FROM paid_claim_lines
GROUP BY provider_id, procedure_code, occupation, age, year, month, regime
