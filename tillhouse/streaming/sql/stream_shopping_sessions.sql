-- Each user's runs of carts without a pause of more than 30 minutes.
-- uses: valid_carts
WITH marked AS (
    SELECT user_id, created_at, list_sum([line.quantity * line.price FOR line IN products]) AS amount,
           created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTES AS paused
    FROM valid_carts WHERE created_at IS NOT NULL
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS cart_count,
       coalesce(sum(amount), 0) AS total_amount
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no FROM marked)
GROUP BY user_id, session_no
