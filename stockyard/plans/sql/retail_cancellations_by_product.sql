-- Per stock code with a cancelled line: cancelled lines and units against all lines.
SELECT StockCode,
       COUNT(*) FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) AS cancelled_lines,
       CAST(-SUM(Quantity) FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) AS BIGINT) AS cancelled_quantity,
       COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) / COUNT(*) AS cancel_rate
FROM retail_raw GROUP BY StockCode
HAVING COUNT(*) FILTER (WHERE STARTS_WITH(InvoiceNo, 'C')) > 0
