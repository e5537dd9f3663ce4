-- Ordered quantity per category over shipped orders; an order counts once per shipment.
SELECT p.category, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity_shipped
FROM products p
JOIN purchase_orders o ON p.product_id = o.product_id
JOIN shipments s ON o.order_id = s.order_id
GROUP BY p.category
