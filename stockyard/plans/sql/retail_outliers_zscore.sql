-- Raw lines whose Quantity and UnitPrice both lie under three sample deviations of the mean.
WITH v AS (
  SELECT *, CAST(Quantity AS DOUBLE) AS q,
         CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE UnitPrice END AS p
  FROM retail_raw
), s AS (
  SELECT AVG(q) AS mq, STDDEV_SAMP(q) AS sq, AVG(p) AS mp, STDDEV_SAMP(p) AS sp FROM v
)
SELECT line_no, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM v, s
WHERE q IS NOT NULL AND p IS NOT NULL AND sq > 0 AND sp > 0
  AND ABS(q - mq) / sq < 3 AND ABS(p - mp) / sp < 3
