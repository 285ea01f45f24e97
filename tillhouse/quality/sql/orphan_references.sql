-- The user and product ids that carts mention but that do not exist.
SELECT kind, missing_id, count(*) AS mentions, count(DISTINCT id) AS cart_count, min(fetched_at) AS first_seen
FROM (SELECT 'user' AS kind, userid AS missing_id, id, fetched_at FROM carts
      UNION ALL SELECT 'product', unnest([line.id FOR line IN products]), id, fetched_at FROM carts)
ANTI JOIN (SELECT 'user' AS kind, id AS missing_id FROM users UNION ALL SELECT 'product', id FROM products)
     USING (kind, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
