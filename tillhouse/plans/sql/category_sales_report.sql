-- The category summary of the typed inputs.
-- uses: transform_products, transform_carts
SELECT category, sum(coalesce(quantity * line.price, 0)) AS total_sales,
       sum(coalesce(quantity, 0))::BIGINT AS items_sold
FROM transform_products LEFT JOIN transform_carts line USING (product_id)
GROUP BY ALL
