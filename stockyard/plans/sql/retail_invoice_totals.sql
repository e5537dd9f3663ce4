-- Per invoice: lines, units, sales value, earliest time, cancellation flag.
SELECT InvoiceNo,
       COUNT(*) AS lines,
       CAST(SUM(Quantity) AS BIGINT) AS quantity,
       SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END) AS revenue,
       MIN(STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M')) AS invoice_at,
       STARTS_WITH(InvoiceNo, 'C') AS cancelled
FROM retail_raw GROUP BY InvoiceNo
