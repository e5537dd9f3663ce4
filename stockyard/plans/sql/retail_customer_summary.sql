-- Per customer: distinct invoices, lines, sales value, first and last invoice time.
SELECT CustomerID AS customer_id,
       COUNT(DISTINCT InvoiceNo) AS invoices,
       COUNT(*) AS lines,
       SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END) AS revenue,
       MIN(STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M')) AS first_invoice_at,
       MAX(STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M')) AS last_invoice_at
FROM retail_raw WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
