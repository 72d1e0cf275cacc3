-- Billed rate keys without a rate: the first cause that holds and the mean of the nearest rates.
WITH u AS (SELECT * FROM link_facts WHERE match_status = 'BILLING_ONLY'),
near AS (
  SELECT u.provider_id, u.procedure_code, u.occupation_norm, u.age_band,
    CASE WHEN r.occupation_norm IS NOT DISTINCT FROM u.occupation_norm THEN 1 WHEN r.age_band = u.age_band THEN 2 ELSE 3 END AS step,
    SUM(r.rate) AS s, COUNT(*) AS n
  FROM u JOIN resolved_rates r ON r.provider_id = u.provider_id AND r.procedure_code = u.procedure_code
  GROUP BY ALL
), best AS (SELECT * FROM near QUALIFY step = MIN(step) OVER (PARTITION BY provider_id, procedure_code, occupation_norm, age_band))
SELECT u.provider_id, u.procedure_code, u.occupation_norm, u.age_band, u.paid_qty, u.paid_amount,
  CASE WHEN u.provider_id IS NULL OR u.provider_id NOT IN (SELECT provider_id FROM rate_contracts WHERE provider_id IS NOT NULL) THEN 'NO_CONTRACT'
    WHEN u.provider_id NOT IN (SELECT provider_id FROM resolved_rates WHERE provider_id IS NOT NULL) THEN 'NO_RATE'
    WHEN b.step IS NULL THEN 'PROCEDURE' WHEN b.step = 1 THEN 'AGE_BAND' WHEN b.step = 2 THEN 'OCCUPATION' ELSE 'BOTH' END AS cause,
  CAST(CAST((2 * CAST(b.s * 1000000 AS HUGEINT) + b.n) // (2 * b.n) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(18,6)) AS nearest_rate
FROM u LEFT JOIN best b ON b.provider_id = u.provider_id AND b.procedure_code = u.procedure_code
  AND b.occupation_norm IS NOT DISTINCT FROM u.occupation_norm AND b.age_band = u.age_band
