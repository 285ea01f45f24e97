-- The items of every readable page.
-- uses: page_items
SELECT page_id, page_skip + place - 1 AS item_offset, pull_id, resource_type, item_id FROM page_items
