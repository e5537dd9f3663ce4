-- Raw lines with no present Quantity or UnitPrice beyond 1.5 interquartile ranges of the exact quartiles.
WITH v AS (
  SELECT *, CAST(Quantity AS DOUBLE) AS q,
         CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE UnitPrice END AS p
  FROM retail_raw
), s AS (
  SELECT QUANTILE_CONT(q, 0.25) AS q1, QUANTILE_CONT(q, 0.75) AS q3,
         QUANTILE_CONT(p, 0.25) AS p1, QUANTILE_CONT(p, 0.75) AS p3 FROM v
)
SELECT line_no, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM v, s
WHERE NOT COALESCE(q < q1 - 1.5 * (q3 - q1) OR q > q3 + 1.5 * (q3 - q1), FALSE)
  AND NOT COALESCE(p < p1 - 1.5 * (p3 - p1) OR p > p3 + 1.5 * (p3 - p1), FALSE)
