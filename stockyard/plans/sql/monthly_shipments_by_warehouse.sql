-- Shipments and their orders' quantity per warehouse and calendar month.
SELECT s.warehouse_id, CAST(DATE_TRUNC('month', s.shipment_date) AS DATE) AS month,
       COUNT(*) AS shipments, CAST(SUM(o.quantity) AS BIGINT) AS quantity
FROM shipments s LEFT JOIN purchase_orders o ON s.order_id = o.order_id
WHERE s.warehouse_id IS NOT NULL AND s.shipment_date IS NOT NULL
GROUP BY s.warehouse_id, DATE_TRUNC('month', s.shipment_date)
