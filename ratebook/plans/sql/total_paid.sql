-- Paid amount per procedure over the window.
SELECT procedure_code, CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS total_paid FROM billing_summary GROUP BY procedure_code
