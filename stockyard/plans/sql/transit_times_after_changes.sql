-- Transit rows after the change log: the last update of the same id sets date and duration.
WITH last_update AS (
  SELECT shipment_id, shipment_date, shipping_time FROM (
    SELECT shipment_id, shipment_date, shipping_time,
           ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY seq DESC) AS r
    FROM shipment_changes WHERE op = 'UPDATE') WHERE r = 1
)
SELECT t.date_id,
       CASE WHEN u.shipment_id IS NOT NULL THEN u.shipment_date ELSE t.shipment_date END AS shipment_date,
       CASE WHEN u.shipment_id IS NOT NULL THEN u.shipping_time ELSE t.shipping_time END AS shipping_time
FROM transit_times t LEFT JOIN last_update u ON t.date_id = u.shipment_id
