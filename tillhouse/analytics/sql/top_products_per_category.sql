-- The five products of each category with most items sold, ties included.
-- uses: sold_lines, current_products
SELECT product_id, category, (rank() OVER (PARTITION BY category ORDER BY items_sold DESC))::INTEGER AS sales_rank,
       name, items_sold, total_sales, items_sold / sum(items_sold) OVER (PARTITION BY category) AS item_share
FROM (SELECT product_id, sum(quantity)::BIGINT AS items_sold, sum(amount) AS total_sales FROM sold_lines GROUP BY ALL)
JOIN current_products USING (product_id)
WHERE category IS NOT NULL
QUALIFY sales_rank <= 5
