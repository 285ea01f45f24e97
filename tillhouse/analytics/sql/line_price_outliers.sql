-- The lines priced over three times or under a third of their product's median.
-- uses: sold_lines
SELECT record_no, line_no, cart_id, product_id, price, median(price::DECIMAL(13, 3)) OVER product AS median_price
FROM (SELECT DISTINCT * FROM sold_lines)
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 5 AND (price > 3 * median_price OR 3 * price < median_price)
