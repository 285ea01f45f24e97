-- Recipes and their authors per cuisine and difficulty, as the example plan sums them up.
-- uses: recipes_etl, users_etl, carts_etl
SELECT cuisine, difficulty, count(*) AS recipe_count, count(DISTINCT user_id) AS authors,
       count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM users_etl)) AS known_authors,
       count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM carts_etl)) AS buying_authors
FROM recipes_etl
GROUP BY cuisine, difficulty
