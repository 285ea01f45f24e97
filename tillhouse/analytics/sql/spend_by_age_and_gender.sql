-- Users, buyers and spending per decade of age and gender.
-- uses: current_users, user_spending
SELECT age // 10 * 10 AS age_group, lower(trim(gender, ' ')) AS gender, count(*) AS user_count,
       count(total_amount) AS buyers, coalesce(sum(total_items), 0)::BIGINT AS total_items,
       coalesce(sum(total_amount), 0) AS total_amount, median(total_amount::DECIMAL(38, 3))::DOUBLE AS median_amount
FROM current_users LEFT JOIN user_spending USING (user_id)
WHERE age > 0
GROUP BY 1, 2
