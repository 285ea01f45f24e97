-- Requests, failures, refetches, items and gaps per pull.
-- uses: parsed_pages, counting_pages
SELECT p.pull_id, p.resource_type, max(p.attempt) AS attempts, count(*) AS requests,
       count(*) - count(p.items) AS failed_requests,
       count(p.items) - count(DISTINCT p.page_skip) FILTER (p.items IS NOT NULL) AS superseded_pages,
       count(c.last_skip) > 0 AS finished, coalesce(sum(len(c.items)), 0)::BIGINT AS item_count,
       count(*) FILTER (c.page_skip <> c.expected_skip) AS gaps
FROM parsed_pages p LEFT JOIN counting_pages c USING (page_id)
GROUP BY ALL
