-- Per warehouse id and month: shipments with their own transit row and the mean transit time.
SELECT s.warehouse_id, CAST(DATE_TRUNC('month', s.shipment_date) AS DATE) AS month,
       COUNT(*) AS shipments, AVG(t.shipping_time) AS avg_shipping_time
FROM shipments s JOIN transit_times t ON s.shipment_id = t.date_id
WHERE s.warehouse_id IS NOT NULL AND s.shipment_date IS NOT NULL
GROUP BY 1, 2
