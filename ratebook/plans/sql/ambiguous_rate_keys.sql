-- Rate keys with more than one resolved row and the spread of their rates.
SELECT provider_id, procedure_code, occupation_norm, age_band, COUNT(*) AS rows,
  COUNT(DISTINCT rate) AS distinct_rates, MIN(rate) AS min_rate, MAX(rate) AS max_rate, MIN(min_priority) AS min_priority
FROM resolved_rates
GROUP BY provider_id, procedure_code, occupation_norm, age_band
HAVING COUNT(*) > 1
