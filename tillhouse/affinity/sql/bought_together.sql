-- The pairs of products in five or more baskets, with confidence and lift.
-- uses: product_pairs
WITH counts AS (SELECT product_id, count(*) AS holders FROM basket_members GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / a.holders AS confidence_ab, baskets / b.holders AS confidence_ba,
       baskets * (SELECT count(DISTINCT cart_id) FROM basket_members) / (a.holders * b.holders) AS lift
FROM product_pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
WHERE product_a < product_b AND baskets >= 5
