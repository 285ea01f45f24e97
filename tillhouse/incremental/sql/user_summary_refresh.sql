-- Carts, items and spending per user after all applicable cart changes.
-- uses: carts_merge
SELECT user_id, count(DISTINCT cart_id) AS cart_count, sum(quantity)::BIGINT AS total_items,
       sum(quantity * price) FILTER (price > 50) AS total_spent
FROM carts_merge
GROUP BY ALL
