-- Every two products that share a basket, in both orders.
-- uses: basket_members
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM basket_members a JOIN basket_members b USING (cart_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
