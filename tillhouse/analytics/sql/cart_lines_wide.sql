-- Each line once, with its buyer's and its product's details.
-- uses: sold_lines, current_users, current_products
SELECT DISTINCT record_no, line_no, cart_id, created_at, user_id, age, gender, city,
       product_id, category, brand, quantity, line.price, amount
FROM sold_lines line LEFT JOIN current_users USING (user_id) LEFT JOIN current_products USING (product_id)
