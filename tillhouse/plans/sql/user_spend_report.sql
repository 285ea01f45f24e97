-- The user summary of the typed inputs, with ages in at most five bins of a round width.
-- uses: transform_users, transform_carts
WITH summary AS (
    SELECT user_id, first_name, age, city, total_spent, total_items
    FROM transform_users JOIN (
        SELECT user_id, sum(total_cart_value) AS total_spent, sum(items)::BIGINT AS total_items
        FROM (SELECT user_id, cart_id, total_cart_value, sum(quantity) AS items FROM transform_carts GROUP BY ALL)
        GROUP BY ALL
    ) USING (user_id)
), bins AS (
    SELECT low, high, min(width) AS width
    FROM (
        SELECT min(age) AS low, max(age) AS high,
               unnest([[1, 2, 5][i % 3 + 1] * power(10, i // 3)::BIGINT FOR i IN range(57)]) AS width
        FROM summary
    )
    WHERE ceil(high / width) - floor(low / width) <= 5
    GROUP BY ALL
)
SELECT *, (SELECT (age - (age = high AND high > low)::INTEGER) // width * width FROM bins) AS binned_age
FROM summary
