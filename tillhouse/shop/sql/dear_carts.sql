-- The valid cart rows that themselves have a line priced above 50, with their own totals.
-- uses: valid_carts
SELECT *, list_sum([line.quantity FOR line IN products])::BIGINT AS items,
       list_sum([line.quantity * line.price FOR line IN products IF line.price > 50])::DECIMAL(38, 2) AS spent
FROM valid_carts
WHERE spent IS NOT NULL
