-- The category summary as each landing date saw it.
-- uses: dear_carts, current_products
WITH listed AS (
    SELECT product_id, category FROM current_products WHERE category IS NOT NULL AND price > 50
), daily AS (
    SELECT category, make_timestamp(epoch_us(fetched_at))::DATE AS load_date,
           sum(line.quantity) AS items, sum(line.quantity * line.price) AS amount
    FROM (SELECT fetched_at, unnest(products) AS line FROM dear_carts) JOIN listed ON line.id = product_id
    GROUP BY ALL
), calendar AS (
    SELECT category, unnest((
        SELECT generate_series(min(landed), max(landed), INTERVAL 1 DAY)
        FROM (SELECT make_timestamp(epoch_us(fetched_at))::DATE AS landed FROM carts)
    ))::DATE AS run_date
    FROM (SELECT DISTINCT category FROM listed)
)
SELECT run_date, calendar.category, coalesce(sum(items), 0)::BIGINT AS items_sold,
       coalesce(sum(amount), 0) AS total_sales
FROM calendar LEFT JOIN daily ON daily.category = calendar.category AND load_date <= run_date
GROUP BY ALL
