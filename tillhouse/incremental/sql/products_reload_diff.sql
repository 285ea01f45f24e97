-- How the products priced above 50 differ before and after all changes.
-- uses: current_products, changed_products
SELECT product_id,
       CASE WHEN was.price IS NULL THEN 'added' WHEN now.price IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE change_type WHEN 'changed' THEN concat_ws(',',
           CASE WHEN was.brand IS DISTINCT FROM now.brand THEN 'brand' END,
           CASE WHEN was.category IS DISTINCT FROM now.category THEN 'category' END,
           CASE WHEN was.price <> now.price THEN 'price' END,
           CASE WHEN was.name IS DISTINCT FROM now.name THEN 'title' END
       ) END AS changed_fields,
       was.price AS old_price, now.price AS new_price
FROM (FROM current_products WHERE price > 50) was
FULL JOIN (FROM changed_products WHERE price > 50) now USING (product_id)
WHERE changed_fields IS DISTINCT FROM ''
