-- Both summaries of the daily run as one report, with the users' ages in at most five bins of a round width.
-- uses: user_summary, category_summary
WITH bins AS (
    SELECT low, high, min(width) AS width
    FROM (
        SELECT min(age) AS low, max(age) AS high,
               unnest([[1, 2, 5][i % 3 + 1] * power(10, i // 3)::BIGINT FOR i IN range(57)]) AS width
        FROM user_summary
    )
    WHERE ceil(high / width) - floor(low / width) <= 5
    GROUP BY ALL
)
SELECT 'user' AS report, user_id, first_name, age, city,
       (SELECT (age - (age = high AND high > low)::INTEGER) // width * width FROM bins) AS binned_age,
       NULL::VARCHAR AS category, total_spent AS amount, total_items AS item_count
FROM user_summary
UNION ALL
SELECT 'category', NULL, NULL, NULL, NULL, NULL, category, total_sales, items_sold FROM category_summary
