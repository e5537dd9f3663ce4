-- References without a parent, and those to rejected orders.
WITH lost_orders AS (
  SELECT order_id, 'product_id' AS column_name, product_id AS missing_id FROM purchase_orders
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL
  SELECT order_id, 'supplier_id', supplier_id FROM purchase_orders
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
)
SELECT 'purchase_orders' AS table_name, order_id AS row_id, column_name, missing_id, 'unknown' AS cause FROM lost_orders
UNION ALL
SELECT 'shipments', shipment_id, 'order_id', order_id, 'unknown' FROM shipments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchase_orders)
UNION ALL
SELECT 'shipments', shipment_id, 'order_id', order_id, 'rejected' FROM shipments
WHERE order_id IN (SELECT order_id FROM lost_orders)
UNION ALL
SELECT 'shipments', shipment_id, 'warehouse_id', warehouse_id, 'unknown' FROM shipments
WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
