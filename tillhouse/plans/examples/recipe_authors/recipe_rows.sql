-- The validated recipes, with their ids named like those of the other tables.
SELECT id AS recipe_id, userId AS user_id, * EXCEPT (id, userId)
FROM IDENTIFIER(:records)
