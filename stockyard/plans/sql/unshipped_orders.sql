-- Orders that no shipment refers to.
SELECT o.* FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id)
