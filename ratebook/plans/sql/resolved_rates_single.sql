-- One resolved rate per key: lowest rate, then regime, then occupation (binary order, NULLs last).
SELECT provider_id, procedure_code, occupation, occupation_norm, age_band, regime, min_priority, negotiation_type, rate
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY provider_id, procedure_code, occupation_norm, age_band
    ORDER BY rate ASC NULLS LAST, regime ASC NULLS LAST, occupation ASC NULLS LAST) AS rn
  FROM resolved_rates
) WHERE rn = 1
