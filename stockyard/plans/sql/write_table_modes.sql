-- Every supplier row twice: the table after a create and one append.
SELECT supplier_id, supplier_name FROM suppliers
UNION ALL
SELECT supplier_id, supplier_name FROM suppliers
