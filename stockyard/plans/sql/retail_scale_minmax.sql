-- Quantity and UnitPrice rescaled onto 0..1 by column minimum and maximum.
WITH v AS (
  SELECT *, CAST(Quantity AS DOUBLE) AS q,
         CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE UnitPrice END AS p
  FROM retail_raw
), s AS (SELECT MIN(q) AS nq, MAX(q) AS xq, MIN(p) AS np, MAX(p) AS xp FROM v)
SELECT line_no, InvoiceNo, StockCode, Description,
       CASE WHEN xq = nq THEN CASE WHEN q IS NOT NULL THEN 0.0 END ELSE (q - nq) / (xq - nq) END AS Quantity,
       InvoiceDate,
       CASE WHEN xp = np THEN CASE WHEN p IS NOT NULL THEN 0.0 END ELSE (p - np) / (xp - np) END AS UnitPrice,
       CustomerID, Country
FROM v, s
