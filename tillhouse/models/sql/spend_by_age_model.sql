-- Per category, the line of a buyer's logarithmic spending on their age.
-- uses: sold_lines, current_users, current_products
WITH points AS (
    SELECT category, age AS x, ln(sum(amount)) AS y
    FROM sold_lines JOIN current_products USING (product_id) JOIN current_users USING (user_id)
    WHERE category IS NOT NULL AND age > 0
    GROUP BY category, user_id, age
), fits AS (
    SELECT category, count(*) AS buyers, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING buyers >= 30 AND min(x) < max(x)
)
SELECT category, buyers, slope, intercept, sqrt(avg(power(y - slope * x - intercept, 2))) AS rmse
FROM fits JOIN points USING (category)
GROUP BY ALL
