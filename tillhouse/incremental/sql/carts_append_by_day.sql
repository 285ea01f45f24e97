-- The cart lines of each landing date, totalled within that date.
-- uses: sold_lines
SELECT load_date, cart_id, user_id, product_id, quantity, price,
       sum(amount) FILTER (price > 50) OVER (PARTITION BY cart_id, load_date) AS total_cart_value
FROM sold_lines
QUALIFY total_cart_value IS NOT NULL
