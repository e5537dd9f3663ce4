-- Sales value, lines and distinct invoices per country text and calendar month.
SELECT Country AS country,
       CAST(DATE_TRUNC('month', STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS month,
       SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END) AS revenue,
       COUNT(*) AS lines,
       COUNT(DISTINCT InvoiceNo) AS invoices
FROM retail_raw
GROUP BY 1, 2
