-- Each product's states, one per moment; the starting row has no time.
-- uses: current_products
SELECT *, false AS deleted FROM current_products
UNION ALL BY NAME
SELECT id AS product_id, title AS name, category, brand, price, deleted IS TRUE AS deleted, modified_at
FROM product_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, modified_at ORDER BY change_no DESC) = 1
