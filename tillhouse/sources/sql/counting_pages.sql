-- The last readable page at each offset of a pull, up to and including the first empty one.
-- uses: parsed_pages
SELECT *, min(page_skip) FILTER (len(items) = 0) OVER (PARTITION BY pull_id, resource_type) AS last_skip,
       (sum(len(items)) OVER walk - len(items))::BIGINT AS items_before,
       lag(page_skip + len(items), 1, 0) OVER walk AS expected_skip
FROM (
    SELECT * FROM parsed_pages
    WHERE items IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, resource_type, page_skip)
)
WINDOW walk AS (PARTITION BY pull_id, resource_type ORDER BY page_skip)
QUALIFY last_skip IS NULL OR page_skip <= last_skip
