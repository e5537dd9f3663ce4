-- Quantity and UnitPrice standardised by mean and population deviation.
WITH v AS (
  SELECT *, CAST(Quantity AS DOUBLE) AS q,
         CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE UnitPrice END AS p
  FROM retail_raw
), s AS (
  SELECT AVG(q) AS mq, STDDEV_POP(q) AS sq, MIN(q) AS nq, MAX(q) AS xq,
         AVG(p) AS mp, STDDEV_POP(p) AS sp, MIN(p) AS np, MAX(p) AS xp FROM v
)
SELECT line_no, InvoiceNo, StockCode, Description,
       CASE WHEN xq = nq THEN CASE WHEN q IS NOT NULL THEN 0.0 END ELSE (q - mq) / sq END AS Quantity,
       InvoiceDate,
       CASE WHEN xp = np THEN CASE WHEN p IS NOT NULL THEN 0.0 END ELSE (p - mp) / sp END AS UnitPrice,
       CustomerID, Country
FROM v, s
