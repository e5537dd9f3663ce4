-- Each order at the price of its product.
SELECT o.order_id, o.order_date, CAST(o.quantity * p.unit_price AS DECIMAL(38, 2)) AS order_value
FROM purchase_orders o LEFT JOIN products p USING (product_id)
