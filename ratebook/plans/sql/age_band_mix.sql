-- Paediatric and adult paid quantity per procedure and the paediatric share.
SELECT procedure_code,
  CAST(COALESCE(SUM(paid_qty) FILTER (WHERE age_band = 'PED'), 0) AS DECIMAL(28,2)) AS ped_qty,
  CAST(COALESCE(SUM(paid_qty) FILTER (WHERE age_band = 'ADULTO'), 0) AS DECIMAL(28,2)) AS adult_qty,
  CASE WHEN COALESCE(SUM(paid_qty) FILTER (WHERE age_band IN ('PED', 'ADULTO')), 0) = 0 THEN NULL
       ELSE CAST(COALESCE(SUM(paid_qty) FILTER (WHERE age_band = 'PED'), 0) AS DOUBLE)
            / CAST(SUM(paid_qty) FILTER (WHERE age_band IN ('PED', 'ADULTO')) AS DOUBLE) END AS ped_share
FROM billing_summary GROUP BY procedure_code
