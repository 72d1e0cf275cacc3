-- Every distinct occupation of contracts and claim lines with its mapped normal form.
WITH seen AS (
  SELECT occupation FROM rate_contracts WHERE occupation IS NOT NULL
  UNION
  SELECT occupation FROM claim_lines WHERE occupation IS NOT NULL
)
SELECT s.occupation, COALESCE(m.occupation_norm, s.occupation) AS occupation_norm, m.occupation IS NOT NULL AS in_map
FROM seen s LEFT JOIN occupation_map m ON m.occupation = s.occupation
