-- Spending and items per known user, with each cart row judged on its own.
-- uses: dear_carts, current_users
SELECT user_id, first_name, sum(spent) AS total_spent, sum(items)::BIGINT AS total_items, age, city
FROM dear_carts JOIN current_users USING (user_id)
GROUP BY ALL
