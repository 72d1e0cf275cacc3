-- Production flag per provider.
SELECT p.provider_id,
  CASE WHEN EXISTS (SELECT 1 FROM billing_summary b WHERE b.provider_id = p.provider_id) THEN 'Sim' ELSE 'Não' END AS has_production
FROM providers p
