-- Shipments after the change log: last update before any delete sets the date; deletes remove.
WITH known AS (
  SELECT c.*, s.shipment_date AS orig_date
  FROM shipment_changes c JOIN shipments s ON c.shipment_id = s.shipment_id
), del AS (
  SELECT shipment_id, MIN(seq) AS del_seq FROM known WHERE op = 'DELETE' GROUP BY shipment_id
), found AS (
  SELECT k.* FROM known k LEFT JOIN del d ON k.shipment_id = d.shipment_id
  WHERE d.del_seq IS NULL OR k.seq <= d.del_seq
), last_update AS (
  SELECT shipment_id, shipment_date FROM (
    SELECT shipment_id, shipment_date,
           ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY seq DESC) AS r
    FROM found WHERE op = 'UPDATE') WHERE r = 1
)
SELECT s.shipment_id, s.order_id, s.warehouse_id,
       CASE WHEN u.shipment_id IS NOT NULL THEN u.shipment_date ELSE s.shipment_date END AS shipment_date
FROM shipments s
LEFT JOIN last_update u ON s.shipment_id = u.shipment_id
WHERE s.shipment_id NOT IN (SELECT shipment_id FROM found WHERE op = 'DELETE')
