-- Every line of the valid carts.
-- uses: valid_carts
SELECT record_no, cart_id, user_id, created_at, fetched_at, line_no::INTEGER AS line_no,
       line.id AS product_id, line.quantity, line.price, (line.quantity * line.price)::DECIMAL(38, 2) AS amount,
       make_timestamp(epoch_us(created_at))::DATE AS sale_date, make_timestamp(epoch_us(fetched_at))::DATE AS load_date
FROM (SELECT *, unnest(products) AS line, generate_subscripts(products, 1) AS line_no FROM valid_carts)
