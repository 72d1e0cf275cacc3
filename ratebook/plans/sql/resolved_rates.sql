-- Most specific tier per rate key, ties kept.
WITH c AS (
  SELECT c.*, COALESCE(m.occupation_norm, c.occupation) AS occupation_norm
  FROM candidate_rates c LEFT JOIN occupation_map m ON m.occupation = c.occupation
  WHERE c.rate IS NOT NULL
), k AS (
  SELECT *, MIN(priority) OVER (PARTITION BY provider_id, procedure_code, occupation_norm, age_band) AS mp
  FROM c
)
SELECT provider_id, procedure_code, occupation, occupation_norm, age_band, regime,
  priority AS min_priority,
  CASE WHEN priority = 3 THEN 'PACOTE' ELSE 'CONTA ABERTA' END AS negotiation_type, rate
FROM k WHERE priority = mp
