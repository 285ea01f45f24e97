-- The recipes table as loaded from the landed pages.
-- uses: pulled_items
SELECT item_id AS recipe_id, record ->> 'name' AS name, record ->> 'difficulty' AS difficulty,
       record ->> 'cuisine' AS cuisine, try_cast(record ->> 'userId' AS BIGINT) AS user_id
FROM pulled_items
WHERE resource_type = 'recipes' AND item_id IS NOT NULL
  AND json_type(record, 'userId') LIKE '%BIGINT' AND user_id IS NOT NULL
  AND json_type(record, ['name', 'difficulty', 'cuisine']) IS NOT DISTINCT FROM repeat(['VARCHAR'], 3)
