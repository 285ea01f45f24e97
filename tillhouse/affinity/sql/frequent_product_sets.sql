-- The sets of two or more products in ten baskets and in a thousandth of all baskets.
-- uses: basket_members
WITH RECURSIVE needed AS (
    SELECT greatest(10, count(DISTINCT cart_id) / 1000) AS least_baskets FROM basket_members
), held AS (
    SELECT cart_id, [product_id] AS ids, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM basket_members, needed
    QUALIFY baskets >= least_baskets
    UNION ALL
    SELECT cart_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id) AS holders
    FROM held JOIN basket_members USING (cart_id), needed
    WHERE product_id > ids[-1]
    QUALIFY holders >= least_baskets
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, baskets
FROM held
WHERE len(ids) > 1
