-- All valid lines, split by the filters and joins that they pass.
-- uses: sold_lines
SELECT price > 50 AS dear_line, cart_id IN (SELECT cart_id FROM sold_lines WHERE price > 50) AS cart_kept,
       (user_id IN (SELECT id FROM users)) IS TRUE AS user_known,
       (product_id IN (SELECT id FROM products WHERE products.price > 50)) IS TRUE AS product_listed,
       count(*) AS line_count, sum(quantity)::BIGINT AS item_count, sum(amount) AS amount
FROM sold_lines
GROUP BY 1, 2, 3, 4
