-- Invoices per number of lines, with their mean sales value.
WITH per_invoice AS (
  SELECT InvoiceNo, COUNT(*) AS lines,
         SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END) AS value
  FROM retail_raw GROUP BY InvoiceNo
)
SELECT lines, COUNT(*) AS invoices, AVG(value) AS avg_invoice_value
FROM per_invoice GROUP BY lines
