-- The products table as loaded from the landed pages.
-- uses: pulled_items
SELECT item_id AS product_id, record ->> 'title' AS name, record ->> 'category' AS category,
       record ->> 'brand' AS brand, try_cast(record ->> 'price' AS DECIMAL(38, 9)) AS price
FROM pulled_items
WHERE resource_type = 'products' AND item_id IS NOT NULL AND price > 50
  AND json_type(record, ['title', 'category', 'brand', 'price'])
      IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'DOUBLE']
