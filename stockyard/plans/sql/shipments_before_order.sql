-- Shipments dated before their own order.
SELECT s.shipment_id, s.order_id, s.shipment_date, o.order_date,
       CAST(o.order_date - s.shipment_date AS INTEGER) AS days_early
FROM shipments s JOIN purchase_orders o ON s.order_id = o.order_id
WHERE s.shipment_date < o.order_date
