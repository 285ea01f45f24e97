-- Every version of each product with its period of validity.
-- uses: product_states
WITH turns AS (
    SELECT *, CASE WHEN NOT deleted THEN row(name, category, brand, price) END AS content
    FROM product_states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY modified_at NULLS FIRST)
)
SELECT product_id, (count(content) OVER in_order)::INTEGER AS version_no, name, category, brand, price,
       modified_at AS valid_from, lead(modified_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY product_id ORDER BY modified_at NULLS FIRST)
QUALIFY NOT deleted
