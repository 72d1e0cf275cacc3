-- Share of priced providers with and without billed activity.
WITH f AS (
  SELECT r.provider_id,
    CASE WHEN EXISTS (SELECT 1 FROM billing_summary b WHERE b.provider_id = r.provider_id) THEN 'Sim' ELSE 'Não' END AS has_production
  FROM (SELECT DISTINCT provider_id FROM resolved_rates) r
)
SELECT has_production, COUNT(*) AS providers, COUNT(*) / (SELECT COUNT(*) FROM f) AS share
FROM f GROUP BY has_production
