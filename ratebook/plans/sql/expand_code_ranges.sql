-- Range contracts of tiers 2 and 5 matched to the price-list items whose code lies inside their range.
SELECT DISTINCT c.contract_id, i.item_id, pr.procedure_code
FROM rate_contracts c
JOIN price_list_items i ON i.price_list_id = c.price_list_id
JOIN procedures pr ON pr.procedure_id = i.procedure_id
WHERE c.tier IN (2, 5)
  AND pr.procedure_code >= c.code_from AND pr.procedure_code <= c.code_to
