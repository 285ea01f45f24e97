-- The table of cart lines as loaded from the landed pages.
-- uses: pulled_items
WITH lines AS (
    SELECT item_id AS cart_id, try_cast(record ->> 'userId' AS BIGINT) AS user_id,
           try_cast(line ->> 'id' AS BIGINT) AS product_id, try_cast(line ->> 'quantity' AS BIGINT) AS quantity,
           try_cast(line ->> 'price' AS DECIMAL(38, 9)) AS price
    FROM (SELECT *, unnest(json_extract(record, '$.products[*]')) AS line FROM pulled_items)
    WHERE resource_type = 'carts' AND item_id IS NOT NULL
      AND json_type(record, 'userId') LIKE '%BIGINT' AND user_id IS NOT NULL
    QUALIFY bool_and((
        json_type(line, 'id') LIKE '%BIGINT' AND product_id IS NOT NULL
        AND json_type(line, 'quantity') = 'UBIGINT' AND quantity > 0
        AND json_type(line, 'price') = 'DOUBLE' AND price > 0
    ) IS TRUE) OVER (PARTITION BY pull_id, item_no)
)
SELECT *, round(sum(quantity * price) FILTER (price > 50) OVER whole_cart, 2)::DECIMAL(38, 9) AS total_cart_value
FROM lines
WINDOW whole_cart AS (PARTITION BY cart_id)
QUALIFY total_cart_value IS NOT NULL
