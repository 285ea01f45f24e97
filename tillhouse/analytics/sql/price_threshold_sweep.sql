-- What the carts load keeps under each of five thresholds.
-- uses: sold_lines
SELECT threshold, count(DISTINCT cart_id) AS cart_count, count(cart_id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_items, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount) FILTER (price > threshold), 0) AS total_value
FROM (VALUES (0), (25), (50), (100), (250)) thresholds(threshold)
LEFT JOIN (SELECT *, max(price) OVER (PARTITION BY cart_id) AS top_price FROM sold_lines) ON top_price > threshold
GROUP BY ALL
