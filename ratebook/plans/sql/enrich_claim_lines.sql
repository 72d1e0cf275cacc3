-- Every delivered claim line with its claim, procedure, patient and payee.
WITH l AS (SELECT DISTINCT * FROM claim_lines), c AS (SELECT DISTINCT * FROM claims)
SELECT l.line_id, l.claim_id, c.batch_id, c.original_batch_id IS NOT NULL AS is_resubmission,
  c.status, c.regime_code, c.regime_label, c.payee_provider_id AS provider_id, p.category,
  p.provider_type, pr.procedure_code, l.grade_type, l.occupation, l.service_at, b.birth_date,
  l.paid_qty, l.paid_amount
FROM l JOIN c ON c.claim_id = l.claim_id
JOIN procedures pr ON pr.procedure_id = l.procedure_id
JOIN beneficiaries b ON b.beneficiary_id = c.beneficiary_id
LEFT JOIN providers p ON p.provider_id = c.payee_provider_id
