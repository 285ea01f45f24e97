-- The tables of a run whose carts load failed at first, with the start that wrote each.
-- uses: daily_run
SELECT table_name, CASE WHEN table_name IN ('users_table', 'products_table') THEN 1 ELSE 2 END AS written_in, row_count
FROM daily_run
