-- Row count and control sum of each table of the daily run.
-- uses: user_summary, category_summary
SELECT 'users_table' AS table_name, count(*) AS row_count, coalesce(sum(age), 0)::DECIMAL(38, 9) AS control_sum
FROM users_etl
UNION ALL SELECT 'products_table', count(*), coalesce(sum(price), 0) FROM products_etl
UNION ALL SELECT 'carts_table', count(*), coalesce(sum(total_cart_value), 0) FROM carts_etl
UNION ALL SELECT 'user_summary_table', count(*), coalesce(sum(total_spent), 0) FROM user_summary
UNION ALL SELECT 'category_summary_table', count(*), coalesce(sum(total_sales), 0) FROM category_summary
