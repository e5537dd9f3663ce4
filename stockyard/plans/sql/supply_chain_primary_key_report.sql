-- Null or repeated primary-key values in the six supply-chain tables.
SELECT * FROM (
  SELECT 'suppliers' AS table_name, supplier_id AS key_value, COUNT(*) AS occurrences FROM suppliers GROUP BY 2
  UNION ALL SELECT 'products', product_id, COUNT(*) FROM products GROUP BY 2
  UNION ALL SELECT 'warehouses', warehouse_id, COUNT(*) FROM warehouses GROUP BY 2
  UNION ALL SELECT 'purchase_orders', order_id, COUNT(*) FROM purchase_orders GROUP BY 2
  UNION ALL SELECT 'shipments', shipment_id, COUNT(*) FROM shipments GROUP BY 2
  UNION ALL SELECT 'transit_times', date_id, COUNT(*) FROM transit_times GROUP BY 2
) WHERE key_value IS NULL OR occurrences > 1
