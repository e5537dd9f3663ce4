-- One audit row per change that finds its shipment, numbered in seq order.
WITH known AS (
  SELECT c.*, s.shipment_date AS orig_date
  FROM shipment_changes c JOIN shipments s ON c.shipment_id = s.shipment_id
), del AS (
  SELECT shipment_id, MIN(seq) AS del_seq FROM known WHERE op = 'DELETE' GROUP BY shipment_id
), found AS (
  SELECT k.* FROM known k LEFT JOIN del d ON k.shipment_id = d.shipment_id
  WHERE d.del_seq IS NULL OR k.seq <= d.del_seq
), logged AS (
  SELECT seq, shipment_id, op,
         CASE WHEN op = 'UPDATE' THEN shipment_date END AS new_date, orig_date, changed_at
  FROM found
)
SELECT ROW_NUMBER() OVER (ORDER BY seq) AS history_id, shipment_id, op AS operation_type,
       CASE WHEN LAG(seq) OVER (PARTITION BY shipment_id ORDER BY seq) IS NULL THEN orig_date
            ELSE LAG(new_date) OVER (PARTITION BY shipment_id ORDER BY seq) END AS old_shipment_date,
       new_date AS new_shipment_date,
       CAST(changed_at AS TIMESTAMP) AS change_timestamp
FROM logged
