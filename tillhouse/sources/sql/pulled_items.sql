-- The items of the pulls that finished, numbered in fetch order.
-- uses: counting_pages, page_items
SELECT i.pull_id, i.resource_type, items_before + place AS item_no, item_id, item, record
FROM page_items i JOIN counting_pages USING (page_id)
WHERE last_skip IS NOT NULL
