-- Paid quantity per procedure over the window.
SELECT procedure_code, CAST(SUM(paid_qty) AS DECIMAL(28,2)) AS total_visits FROM billing_summary GROUP BY procedure_code
