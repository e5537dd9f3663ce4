-- Per stock code, the five codes that share the most invoices with it.
WITH items AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_raw WHERE NOT starts_with(InvoiceNo, 'C')),
pairs AS (
  SELECT a.StockCode, b.StockCode AS companion, COUNT(*) AS invoices
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL
)
SELECT StockCode, ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY invoices DESC, companion) AS rank, companion, invoices
FROM pairs QUALIFY rank <= 5
