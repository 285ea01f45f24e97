-- The ids on several rows of a table, with their number of different contents.
SELECT resource_type, id, sum(copies)::BIGINT AS row_count, count(*) AS variants
FROM (
    SELECT 'users' AS resource_type, id, count(*) AS copies
    FROM users GROUP BY id, firstname, lastname, gender, age, address
    UNION ALL SELECT 'products', id, count(*) FROM products GROUP BY id, title, category, brand, price
    UNION ALL SELECT 'carts', id, count(*) FROM carts GROUP BY id, userid, products, created_at
)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
