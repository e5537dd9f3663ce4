-- Per country text: lines, cancelled lines, their share and the cancelled sales value.
SELECT Country AS country, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) AS cancelled_lines,
       SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END)
         FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) AS cancelled_value,
       COUNT(*) FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) / COUNT(*) AS cancel_rate
FROM retail_raw GROUP BY Country
