-- The valid typed products priced above 50.
SELECT * EXCLUDE (record_no) RENAME (id AS product_id, title AS name)
FROM products
WHERE COLUMNS(*) IS NOT NULL AND price > 50
