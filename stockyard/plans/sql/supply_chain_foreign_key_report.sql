-- Child key values with no parent row, per declared reference.
SELECT 'purchase_orders.product_id' AS child, product_id AS missing_key, COUNT(*) AS rows
FROM purchase_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'purchase_orders.supplier_id', supplier_id, COUNT(*)
FROM purchase_orders WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'shipments.order_id', order_id, COUNT(*)
FROM shipments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'shipments.warehouse_id', warehouse_id, COUNT(*)
FROM shipments WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL) GROUP BY 2
