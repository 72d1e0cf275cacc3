-- Tier 4 candidate rates with the consultation fallback to specialties.
SELECT provider_id, procedure_code, occupation, max_age, regime, priority, rate,
  CASE WHEN max_age < 18 THEN 'PED' ELSE 'ADULTO' END AS age_band
FROM (
  SELECT * FROM item_rates_base WHERE procedure_code <> '1.01.01.012'
  UNION ALL
  SELECT * FROM item_rates_base
  WHERE procedure_code = '1.01.01.012' AND COALESCE(rtrim(occupation), '') <> ''
  UNION ALL
  SELECT b.provider_id, b.procedure_code, a.specialty, b.max_age, b.regime, b.priority, b.rate
  FROM item_rates_base b JOIN active_specialties a ON a.provider_id = b.provider_id
  WHERE b.procedure_code = '1.01.01.012' AND COALESCE(rtrim(b.occupation), '') = ''
) u
