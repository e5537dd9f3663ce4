-- Exact ordered value per product category, shipped or not.
SELECT p.category,
       CAST(SUM(p.unit_price * o.quantity) AS DECIMAL(38,2)) AS total_shipment_value
FROM products p
JOIN purchase_orders o ON p.product_id = o.product_id
GROUP BY p.category
