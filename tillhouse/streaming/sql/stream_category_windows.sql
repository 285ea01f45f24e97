-- Sales per hour and category of the carts that landed within a day.
-- uses: sold_lines, current_products
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start, category,
       sum(quantity)::BIGINT AS items_sold, sum(amount) AS total_sales
FROM sold_lines LEFT JOIN current_products USING (product_id)
WHERE fetched_at <= created_at + INTERVAL 24 HOURS
GROUP BY ALL
