-- The category summary after all product changes.
-- uses: changed_products, transform_carts
SELECT category, sum(coalesce(quantity, 0))::BIGINT AS items_sold,
       sum(coalesce(quantity * line.price, 0)) AS total_sales
FROM changed_products product LEFT JOIN transform_carts line USING (product_id)
WHERE category IS NOT NULL AND product.price > 50
GROUP BY ALL
