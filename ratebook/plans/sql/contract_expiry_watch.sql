-- Contracts ending within 90 days after 2024-11-15 12:00:00.
WITH c AS (
  SELECT DISTINCT contract_id, tier, provider_id, valid_to FROM rate_contracts
  WHERE valid_to > TIMESTAMP '2024-11-15 12:00:00'
    AND valid_to <= TIMESTAMP '2024-11-15 12:00:00' + INTERVAL 90 DAY
)
SELECT c.contract_id, c.tier, c.provider_id, p.provider_name, c.valid_to,
  CAST(date_diff('day', DATE '2024-11-15', CAST(c.valid_to AS DATE)) AS INTEGER) AS days_left
FROM c LEFT JOIN providers p ON p.provider_id = c.provider_id
