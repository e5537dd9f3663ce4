-- Per customer: days since the last purchase (to the export's last day), invoices, sales value.
WITH lines AS (
  SELECT CustomerID, InvoiceNo, CAST(STRPTIME(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS day,
         CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END AS v
  FROM retail_raw
), last AS (SELECT MAX(day) AS d FROM lines)
SELECT CustomerID AS customer_id, CAST((SELECT d FROM last) - MAX(day) AS INTEGER) AS recency_days,
       COUNT(DISTINCT InvoiceNo) AS frequency, SUM(v) AS monetary
FROM lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
