-- Exact ordered value and units per supplier and product category.
SELECT o.supplier_id, p.category,
       CAST(SUM(p.unit_price * o.quantity) AS DECIMAL(38,2)) AS total_value,
       CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM purchase_orders o
JOIN products p ON o.product_id = p.product_id
WHERE o.supplier_id IN (SELECT supplier_id FROM suppliers)
GROUP BY o.supplier_id, p.category
