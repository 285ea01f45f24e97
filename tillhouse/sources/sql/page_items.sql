-- The items of all readable pages. A lookup finds a key's first value, so record has the keys in reverse.
-- uses: parsed_pages
SELECT page_id, pull_id, resource_type, page_skip, place, item,
       ('{' || array_to_string(list_reverse(list_transform(
           json_keys(item), lambda name, i: to_json(name) || ':' || json_extract(item, '$.*')[i]
       )), ',') || '}')::JSON AS record,
       CASE WHEN json_type(record, 'id') LIKE '%BIGINT' THEN try_cast(record ->> 'id' AS BIGINT) END AS item_id
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM parsed_pages)
