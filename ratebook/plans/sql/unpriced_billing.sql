-- Per provider with billing that finds no rate: unmatched keys and paid amount, and their share of all billing.
SELECT provider_id,
  COUNT(*) FILTER (WHERE match_status = 'BILLING_ONLY') AS unmatched_keys,
  CAST(COALESCE(SUM(paid_amount) FILTER (WHERE match_status = 'BILLING_ONLY'), 0) AS DECIMAL(28,2)) AS unmatched_paid,
  CAST(COALESCE(SUM(paid_amount) FILTER (WHERE match_status IN ('BOTH', 'BILLING_ONLY')), 0) AS DECIMAL(28,2)) AS total_paid,
  CASE WHEN COALESCE(SUM(paid_amount) FILTER (WHERE match_status IN ('BOTH', 'BILLING_ONLY')), 0) = 0 THEN NULL
       ELSE CAST(COALESCE(SUM(paid_amount) FILTER (WHERE match_status = 'BILLING_ONLY'), 0) AS DOUBLE)
            / CAST(SUM(paid_amount) FILTER (WHERE match_status IN ('BOTH', 'BILLING_ONLY')) AS DOUBLE) END AS unmatched_share
FROM link_facts
GROUP BY provider_id
HAVING COUNT(*) FILTER (WHERE match_status = 'BILLING_ONLY') > 0
