-- Paid, eligible lines of the twelve closed months before the default instant.
SELECT e.line_id, e.provider_id, e.procedure_code, e.occupation,
  CAST(year(e.service_at) - year(e.birth_date) AS INTEGER) AS age,
  CASE WHEN year(e.service_at) - year(e.birth_date) < 18 THEN 'PED' ELSE 'ADULTO' END AS age_band,
  CAST(year(e.service_at) AS INTEGER) AS year, CAST(month(e.service_at) AS INTEGER) AS month,
  upper(e.regime_label) AS regime, e.paid_qty, e.paid_amount
FROM enrich_claim_lines e
WHERE (e.paid_qty > 0 OR e.paid_amount > 0) AND e.status = 4 AND NOT e.is_resubmission
  AND e.regime_code IS NOT NULL AND e.provider_type IS NOT NULL AND e.provider_type <> 21
  AND e.category IN (1, 2, 3) AND e.grade_type IS NOT NULL
  AND upper(rtrim(e.grade_type)) NOT IN ('MATERIAIS', 'MEDICAMENTOS')
  AND e.service_at BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-10-31 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = e.provider_id AND h.hold_kind = 'LEAVE' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
  AND NOT EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = e.provider_id AND h.hold_kind = 'PROCESS' AND h.process_type = 'D' AND h.valid_from < TIMESTAMP '2024-11-15 12:00:00' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
