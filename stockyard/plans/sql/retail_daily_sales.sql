-- Per calendar day: sales value, distinct invoices, distinct known customers.
SELECT CAST(STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS day,
       SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END) AS revenue,
       COUNT(DISTINCT InvoiceNo) AS invoices,
       COUNT(DISTINCT CustomerID) AS customers
FROM retail_raw GROUP BY 1
