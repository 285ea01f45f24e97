-- All lines of each cart id that has a line priced above 50, with the total of those lines.
-- uses: sold_lines
SELECT cart_id, user_id, product_id, quantity, price,
       sum(amount) FILTER (price > 50) OVER (PARTITION BY cart_id) AS total_cart_value
FROM sold_lines
QUALIFY total_cart_value IS NOT NULL
