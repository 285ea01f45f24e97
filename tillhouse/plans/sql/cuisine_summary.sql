-- Recipes, authors and the authors' spending per cuisine.
-- uses: sold_lines
SELECT cuisine, count(DISTINCT id) AS recipe_count, count(DISTINCT userid) AS authors,
       coalesce(sum(spent) FILTER (mention = 1), 0) AS author_spent
FROM (SELECT *, row_number() OVER (PARTITION BY cuisine, userid) AS mention FROM recipes)
LEFT JOIN (SELECT user_id, sum(amount) AS spent FROM sold_lines WHERE price > 50 GROUP BY ALL) ON user_id = userid
GROUP BY ALL
