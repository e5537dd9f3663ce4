-- Per warehouse id: shipments with their own transit row and the unrounded mean time.
SELECT w.warehouse_id, w.warehouse_name, COUNT(*) AS shipments,
       AVG(t.shipping_time) AS avg_shipping_time
FROM shipments s
JOIN warehouses w ON s.warehouse_id = w.warehouse_id
JOIN transit_times t ON s.shipment_id = t.date_id
GROUP BY w.warehouse_id, w.warehouse_name
