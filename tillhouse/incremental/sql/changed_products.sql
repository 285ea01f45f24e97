-- The products after all changes.
-- uses: product_states
SELECT * FROM product_states
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST) = 1 AND NOT deleted
