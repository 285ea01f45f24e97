-- Twenty steps of PageRank over the products that share two or more baskets.
-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT product_a, product_b, baskets / sum(baskets) OVER (PARTITION BY product_a) AS share,
           1 / count(DISTINCT product_a) OVER () AS even_share
    FROM product_pairs
    WHERE baskets >= 2
), walk AS (
    SELECT 0 AS step, product_a AS product_id, count(*) AS neighbours, even_share AS score FROM links GROUP BY ALL
    UNION ALL
    SELECT step + 1, product_b, count(*), 0.15 * even_share + 0.85 * sum(score * share)
    FROM walk JOIN links ON product_a = product_id
    WHERE step < 20
    GROUP BY step, product_b, even_share
)
SELECT product_id, neighbours, score FROM walk WHERE step = 20
