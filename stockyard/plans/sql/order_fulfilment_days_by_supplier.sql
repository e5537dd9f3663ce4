-- Per supplier: orders with a dated shipment, mean and largest wait until the first one.
WITH first_ship AS (
  SELECT order_id, MIN(shipment_date) AS first_ship
  FROM shipments WHERE shipment_date IS NOT NULL GROUP BY order_id
), waits AS (
  SELECT o.supplier_id, CAST(f.first_ship - o.order_date AS INTEGER) AS wait
  FROM purchase_orders o JOIN first_ship f ON o.order_id = f.order_id
  WHERE o.supplier_id IS NOT NULL AND o.order_date IS NOT NULL
)
SELECT supplier_id, COUNT(wait) AS orders, AVG(wait) AS avg_wait_days,
       CAST(MAX(wait) AS INTEGER) AS max_wait_days
FROM waits GROUP BY supplier_id
