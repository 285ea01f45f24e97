-- The products priced above 50 after all applicable changes.
SELECT id AS product_id, title AS name, category, brand, price, modified_at
FROM (FROM products UNION ALL BY NAME FROM product_changes)
WHERE id IS NOT NULL AND (deleted OR title IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL AND price > 0)
QUALIFY deleted IS NOT TRUE AND price > 50
    AND row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, change_no DESC, record_no DESC) = 1
