-- Each category's ordered value and its share of the total, in percent.
WITH v AS (
  SELECT p.category,
         CAST(SUM(p.unit_price * o.quantity) AS DECIMAL(38,2)) AS total_value
  FROM products p
  JOIN purchase_orders o ON p.product_id = o.product_id
  GROUP BY p.category
)
SELECT category, total_value,
       CAST(total_value AS DOUBLE) / CAST(SUM(total_value) OVER () AS DOUBLE) * 100.0 AS share_pct
FROM v
