-- Candidates, NULL rates and winners per tier.
SELECT t.priority,
  (SELECT COUNT(*) FROM candidate_rates c WHERE c.priority = t.priority) AS candidates,
  (SELECT COUNT(*) FROM candidate_rates c WHERE c.priority = t.priority AND c.rate IS NULL) AS null_rates,
  (SELECT COUNT(*) FROM resolved_rates r WHERE r.min_priority = t.priority) AS winners,
  (SELECT COUNT(DISTINCT provider_id) FROM resolved_rates r WHERE r.min_priority = t.priority) AS winning_providers
FROM (SELECT UNNEST([1, 2, 3, 4, 5]) AS priority) t
