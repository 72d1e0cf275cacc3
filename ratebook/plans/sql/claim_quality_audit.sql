-- Raw claim lines counted by the first reason they miss billing at 2024-11-15 12:00:00.
WITH l AS (SELECT DISTINCT * FROM claim_lines),
c AS (SELECT DISTINCT * FROM claims),
x AS (
  SELECT l.line_id, l.paid_qty, l.paid_amount, l.grade_type, l.service_at,
    c.claim_id AS c_id, c.status, c.original_batch_id, c.regime_code, c.payee_provider_id AS provider_id,
    pr.procedure_id AS pr_id, b.beneficiary_id AS b_id, p.provider_type, p.category
  FROM l
  LEFT JOIN c ON c.claim_id = l.claim_id
  LEFT JOIN procedures pr ON pr.procedure_id = l.procedure_id
  LEFT JOIN beneficiaries b ON b.beneficiary_id = c.beneficiary_id
  LEFT JOIN providers p ON p.provider_id = c.payee_provider_id
),
r AS (
  SELECT paid_amount, CASE
    WHEN c_id IS NULL THEN 'ORPHAN_CLAIM'
    WHEN pr_id IS NULL THEN 'ORPHAN_PROCEDURE'
    WHEN b_id IS NULL THEN 'ORPHAN_BENEFICIARY'
    WHEN status <> 4 THEN 'NOT_PAID'
    WHEN original_batch_id IS NOT NULL THEN 'RESUBMISSION'
    WHEN regime_code IS NULL THEN 'NO_REGIME'
    WHEN NOT (COALESCE(paid_qty > 0, false) OR COALESCE(paid_amount > 0, false)) THEN 'ZERO_PAYMENT'
    WHEN NOT COALESCE(service_at BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-10-31 00:00:00', false) THEN 'OUT_OF_WINDOW'
    WHEN provider_type IS NULL OR provider_type = 21 THEN 'PROVIDER_TYPE'
    WHEN category IS NULL OR category NOT IN (1, 2, 3) THEN 'CATEGORY'
    WHEN grade_type IS NULL OR upper(rtrim(grade_type)) IN ('MATERIAIS', 'MEDICAMENTOS') THEN 'GRADE_EXCLUDED'
    WHEN EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = x.provider_id AND h.hold_kind = 'LEAVE' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
      OR EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = x.provider_id AND h.hold_kind = 'PROCESS' AND h.process_type = 'D' AND h.valid_from < TIMESTAMP '2024-11-15 12:00:00' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
      THEN 'PROVIDER_HELD'
    ELSE 'BILLED' END AS reason
  FROM x
)
SELECT reason, COUNT(*) AS lines, CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS paid_amount FROM r GROUP BY reason
