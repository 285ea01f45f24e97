-- Each category's sales on every date, with a seven-day total and the change against a week earlier.
-- uses: sold_lines, current_products
WITH daily AS (
    SELECT category, sale_date, sum(amount) AS amount
    FROM sold_lines JOIN current_products USING (product_id)
    WHERE category IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily))::DATE
               AS sale_date
    FROM (SELECT DISTINCT category FROM daily)
)
SELECT category, sale_date, coalesce(amount, 0) AS day_sales,
       sum(day_sales) OVER (PARTITION BY category ORDER BY sale_date ROWS 6 PRECEDING) AS sales_7d,
       day_sales - lag(day_sales, 7) OVER (PARTITION BY category ORDER BY sale_date) AS week_change
FROM calendar LEFT JOIN daily USING (category, sale_date)
