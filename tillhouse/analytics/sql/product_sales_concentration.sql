-- All sold products ranked by sales, with a running total and share.
-- uses: sold_lines
SELECT *, row_number() OVER ranking AS sales_rank, sum(total_sales) OVER ranking AS running_sales,
       running_sales::DOUBLE / (sum(total_sales) OVER ())::DOUBLE AS running_share
FROM (SELECT product_id, sum(amount) AS total_sales FROM sold_lines GROUP BY ALL)
WINDOW ranking AS (ORDER BY total_sales DESC, product_id)
