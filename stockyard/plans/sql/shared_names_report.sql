-- Names held by two or more distinct ids, per table.
SELECT 'suppliers' AS table_name, supplier_name AS name, COUNT(DISTINCT supplier_id) AS ids
FROM suppliers WHERE supplier_name IS NOT NULL GROUP BY supplier_name HAVING COUNT(DISTINCT supplier_id) >= 2
UNION ALL
SELECT 'products', product_name, COUNT(DISTINCT product_id)
FROM products WHERE product_name IS NOT NULL GROUP BY product_name HAVING COUNT(DISTINCT product_id) >= 2
UNION ALL
SELECT 'warehouses', warehouse_name, COUNT(DISTINCT warehouse_id)
FROM warehouses WHERE warehouse_name IS NOT NULL GROUP BY warehouse_name HAVING COUNT(DISTINCT warehouse_id) >= 2
