-- Each user with the smallest id that a chain of shared addresses reaches.
WITH RECURSIVE residences AS (
    -- In lower case a dotted capital I keeps its dot, which DuckDB would drop.
    SELECT DISTINCT id, nullif(lower(replace(trim(address.address, ' '), 'İ', 'i' || chr(775))), '') AS line,
           nullif(lower(trim(address.postalcode, ' ')), '') AS code
    FROM (SELECT id, address FROM users UNION ALL SELECT id, address FROM user_changes)
    WHERE id IS NOT NULL
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY line, code) AS other FROM residences WHERE line || code IS NOT NULL
), reach AS (
    SELECT id, id AS reached FROM residences
    UNION
    SELECT other, reached
    FROM reach JOIN (FROM spokes UNION SELECT other, id FROM spokes) USING (id)
    WHERE reached < other
)
SELECT id AS user_id, min(reached) AS household_id, count(*) OVER (PARTITION BY min(reached)) AS household_size
FROM reach
GROUP BY id
