-- The ten biggest spenders of each city.
-- uses: current_users, user_spending
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY total_amount DESC, user_id))::INTEGER AS city_rank,
       user_id, first_name, total_amount
FROM (SELECT * REPLACE (lower(trim(city, ' ')) AS city) FROM current_users) JOIN user_spending USING (user_id)
WHERE city <> ''
QUALIFY city_rank <= 10
