-- Spending and items for each loaded user with cart lines.
-- uses: users_etl, carts_etl
SELECT user_id, first_name, total_spent, total_items, age, city
FROM users_etl JOIN (
    SELECT user_id, sum(total_cart_value) AS total_spent, sum(items)::BIGINT AS total_items
    FROM (SELECT user_id, cart_id, total_cart_value, sum(quantity) AS items FROM carts_etl GROUP BY ALL)
    GROUP BY ALL
) USING (user_id)
