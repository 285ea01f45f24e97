-- One row per distinct cart.
SELECT id AS cart_id, userid AS user_id, created_at, len(products)::INTEGER AS line_count
FROM (SELECT DISTINCT id, userid, created_at, products FROM carts WHERE id IS NOT NULL)
