-- Each buyer's recency, frequency and money, scored from 1 to 5.
-- uses: sold_lines
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_cart_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY cart_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM (
    SELECT user_id, max(created_at) AS last_cart_at, count(DISTINCT cart_id) AS cart_count, sum(amount) AS total_amount
    FROM sold_lines WHERE created_at IS NOT NULL GROUP BY ALL
)
