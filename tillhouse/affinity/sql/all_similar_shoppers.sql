-- Every pair of users with five products each and a Jaccard similarity of 0.6 or more, by brute force.
-- uses: sold_lines
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM (SELECT DISTINCT user_id, product_id FROM sold_lines)
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM bought a JOIN bought b USING (product_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.6
