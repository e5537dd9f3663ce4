-- Per table: rows, rows with a null or shared key, rows with an orphan reference.
WITH k AS (
  SELECT 'suppliers' AS t, supplier_id AS key FROM suppliers
  UNION ALL SELECT 'products', product_id FROM products
  UNION ALL SELECT 'warehouses', warehouse_id FROM warehouses
  UNION ALL SELECT 'purchase_orders', order_id FROM purchase_orders
  UNION ALL SELECT 'shipments', shipment_id FROM shipments
  UNION ALL SELECT 'transit_times', date_id FROM transit_times
), c AS (SELECT t, key, COUNT(*) AS n FROM k GROUP BY t, key),
kp AS (
  SELECT t, SUM(n) AS rows, COALESCE(SUM(CASE WHEN key IS NULL OR n > 1 THEN n END), 0) AS key_problems
  FROM c GROUP BY t
), o AS (
  SELECT 'purchase_orders' AS t, COUNT(*) AS orphans FROM purchase_orders po
  WHERE (po.product_id IS NOT NULL AND po.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
     OR (po.supplier_id IS NOT NULL AND po.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))
  UNION ALL
  SELECT 'shipments', COUNT(*) FROM shipments s
  WHERE (s.order_id IS NOT NULL AND s.order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL))
     OR (s.warehouse_id IS NOT NULL AND s.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL))
)
SELECT kp.t AS table_name, CAST(kp.rows AS BIGINT) AS rows, CAST(kp.key_problems AS BIGINT) AS key_problems,
       CAST(COALESCE(o.orphans, 0) AS BIGINT) AS orphan_references
FROM kp LEFT JOIN o ON kp.t = o.t
