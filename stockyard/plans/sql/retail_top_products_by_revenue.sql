-- The ten stock codes with the highest sales value.
WITH per_code AS (
  SELECT StockCode,
         SUM(CASE WHEN (NOT ISFINITE(UnitPrice) AND NOT ISINF(UnitPrice)) THEN NULL ELSE Quantity * UnitPrice END) AS revenue,
         CAST(SUM(Quantity) AS BIGINT) AS quantity
  FROM retail_raw GROUP BY StockCode
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, StockCode) AS INTEGER) AS rank,
       StockCode, revenue, quantity
FROM per_code WHERE revenue IS NOT NULL
ORDER BY revenue DESC, StockCode
LIMIT 10
