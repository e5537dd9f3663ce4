-- Changes that touch no shipment: the id never was one, or an earlier change deleted it.
WITH known AS (
  SELECT c.*, s.shipment_date AS orig_date
  FROM shipment_changes c JOIN shipments s ON c.shipment_id = s.shipment_id
), del AS (
  SELECT shipment_id, MIN(seq) AS del_seq FROM known WHERE op = 'DELETE' GROUP BY shipment_id
), found AS (
  SELECT k.* FROM known k LEFT JOIN del d ON k.shipment_id = d.shipment_id
  WHERE d.del_seq IS NULL OR k.seq <= d.del_seq
)
SELECT c.seq, c.shipment_id, c.op,
       CASE WHEN s.shipment_id IS NULL THEN 'unknown' ELSE 'deleted' END AS reason
FROM shipment_changes c
LEFT JOIN shipments s ON c.shipment_id = s.shipment_id
LEFT JOIN del d ON c.shipment_id = d.shipment_id
WHERE s.shipment_id IS NULL OR c.seq > d.del_seq
