-- Per product, the prices paid against the list price of the moment.
-- uses: sold_lines, product_states
SELECT product_id, count(*) AS line_count, count(*) FILTER (line.price < listed.price) AS discounted_lines,
       sum(amount) AS paid_amount, sum(quantity * listed.price) AS list_amount
FROM (SELECT *, epoch_us(created_at) AS moment FROM sold_lines WHERE created_at IS NOT NULL) line
ASOF JOIN (SELECT *, coalesce(epoch_us(modified_at), -9223372036854775807) AS moment FROM product_states) listed
     USING (product_id, moment)
WHERE NOT deleted AND listed.price > 0
GROUP BY ALL
