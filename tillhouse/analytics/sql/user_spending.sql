-- Items and amount of all lines per user.
-- uses: sold_lines
SELECT user_id, sum(quantity)::BIGINT AS total_items, sum(amount) AS total_amount FROM sold_lines GROUP BY ALL
