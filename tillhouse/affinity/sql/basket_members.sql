-- The distinct products of each cart id.
-- uses: sold_lines
SELECT DISTINCT cart_id, product_id FROM sold_lines
