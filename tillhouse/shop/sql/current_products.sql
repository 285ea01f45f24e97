-- Per product id, the row that landed last.
SELECT id AS product_id, title AS name, category, brand, price
FROM products
WHERE id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
