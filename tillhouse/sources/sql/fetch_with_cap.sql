-- The items of each pull, in whole pages until 50 are taken.
-- uses: counting_pages, page_items
SELECT i.pull_id, i.resource_type, items_before + place AS item_no, item_id
FROM page_items i JOIN counting_pages USING (page_id)
WHERE items_before < 50
QUALIFY last_skip IS NOT NULL OR count(*) OVER (PARTITION BY i.pull_id, i.resource_type) >= 50
