-- Per cuisine and difficulty: the recipes, their authors, and those authors who are known users or have bought.
WITH authors AS (
    SELECT cuisine, difficulty, user_id, count(*) AS recipes FROM recipes_table GROUP BY ALL
)
SELECT cuisine, difficulty, sum(recipes) AS recipe_count, count(*) AS authors,
       count(known.user_id) AS known_authors, count(buying.user_id) AS buying_authors
FROM authors
LEFT JOIN (SELECT DISTINCT user_id FROM users_table) known ON known.user_id = authors.user_id
LEFT JOIN (SELECT DISTINCT user_id FROM carts_table) buying ON buying.user_id = authors.user_id
GROUP BY cuisine, difficulty
