-- The lines of the carts after all applicable changes.
-- uses: valid_carts
WITH states AS (
    SELECT * FROM valid_carts
    UNION ALL BY NAME
    SELECT * RENAME (id AS cart_id, userid AS user_id) FROM cart_changes
    WHERE id IS NOT NULL AND (deleted OR userid IS NOT NULL AND len(products) = len(
        [1 FOR line IN products IF line.id IS NOT NULL AND line.quantity > 0 AND line.price > 0]
    ))
), winners AS (
    SELECT * FROM states
    QUALIFY deleted IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY cart_id ORDER BY modified_at DESC NULLS LAST, change_no DESC, record_no DESC
    )
)
SELECT cart_id, line_no::INTEGER AS line_no, user_id, line.id AS product_id, line.quantity, line.price,
       sum(line.quantity * line.price) FILTER (line.price > 50) OVER (PARTITION BY cart_id) AS total_cart_value
FROM (SELECT *, unnest(products) AS line, generate_subscripts(products, 1) AS line_no FROM winners)
QUALIFY total_cart_value IS NOT NULL
