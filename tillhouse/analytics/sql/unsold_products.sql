-- The products without a sale on the last 28 dates.
-- uses: valid_carts, sold_lines, current_products
SELECT product_id, name, category, product.price, max(created_at) AS last_sold_at
FROM current_products product LEFT JOIN sold_lines USING (product_id)
GROUP BY ALL
HAVING (max(sale_date) > (SELECT make_timestamp(epoch_us(max(created_at)))::DATE - 28 FROM valid_carts)) IS NOT TRUE
