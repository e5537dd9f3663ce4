-- The five product names with the largest ordered quantity; null totals rank first.
SELECT p.product_name, CAST(SUM(o.quantity) AS BIGINT) AS total_shipment_quantity
FROM products p
JOIN purchase_orders o ON p.product_id = o.product_id
GROUP BY p.product_name
ORDER BY total_shipment_quantity DESC NULLS FIRST, p.product_name ASC NULLS LAST
LIMIT 5
