-- Sales per category in one column per age group.
-- uses: sold_lines, current_users, current_products
SELECT category,
       sum(CASE WHEN age BETWEEN 1 AND 19 THEN amount ELSE 0 END) AS under_20,
       sum(CASE WHEN age BETWEEN 20 AND 39 THEN amount ELSE 0 END) AS from_20,
       sum(CASE WHEN age BETWEEN 40 AND 59 THEN amount ELSE 0 END) AS from_40,
       sum(CASE WHEN age >= 60 THEN amount ELSE 0 END) AS from_60,
       sum(CASE WHEN age >= 1 THEN 0 ELSE amount END) AS age_unknown
FROM sold_lines LEFT JOIN current_users USING (user_id) LEFT JOIN current_products USING (product_id)
GROUP BY ALL
