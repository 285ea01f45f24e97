-- Items, sales and buyers per brand, per category and overall.
-- uses: sold_lines, current_products
SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'all' END AS grain,
       category, brand, sum(quantity)::BIGINT AS items_sold, sum(amount) AS total_sales,
       count(DISTINCT user_id) AS buyers
FROM sold_lines JOIN current_products USING (product_id)
GROUP BY ROLLUP (category, brand)
HAVING count(*) > 0
