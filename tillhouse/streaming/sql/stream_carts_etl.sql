-- The lines of each loadable raw cart that has a line priced above 50.
-- uses: json_records
WITH lines AS (
    SELECT record_no, line_no::INTEGER AS line_no,
           try_cast(record ->> 'id' AS BIGINT) AS cart_id, try_cast(record ->> 'userId' AS BIGINT) AS user_id,
           try_cast(line ->> 'id' AS BIGINT) AS product_id, try_cast(line ->> 'quantity' AS BIGINT) AS quantity,
           try_cast(line ->> 'price' AS DECIMAL(38, 9)) AS price
    FROM json_records, unnest(json_extract(record, '$.products[*]')) WITH ORDINALITY AS listed(line, line_no)
    WHERE resource_type = 'carts' AND json_type(record, 'id') LIKE '%BIGINT' AND cart_id IS NOT NULL
      AND json_type(record, 'userId') LIKE '%BIGINT' AND user_id IS NOT NULL
    QUALIFY bool_and((
        json_type(line, 'id') LIKE '%BIGINT' AND product_id IS NOT NULL
        AND json_type(line, 'quantity') = 'UBIGINT' AND quantity > 0
        AND json_type(line, 'price') = 'DOUBLE' AND price > 0
    ) IS TRUE) OVER (PARTITION BY record_no)
)
SELECT *, round(sum(quantity * price) FILTER (price > 50) OVER whole_cart, 2)::DECIMAL(38, 9) AS total_cart_value
FROM lines
WINDOW whole_cart AS (PARTITION BY record_no)
QUALIFY total_cart_value IS NOT NULL
