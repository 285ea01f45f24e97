-- Items and sales for each category of the loaded products.
-- uses: products_etl, carts_etl
SELECT category, sum(coalesce(quantity, 0))::BIGINT AS items_sold,
       sum(coalesce(quantity * line.price, 0)) AS total_sales
FROM products_etl LEFT JOIN carts_etl line USING (product_id)
GROUP BY ALL
