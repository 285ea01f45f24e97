-- For each raw record, the daily and configured checks of its resource that it fails.
-- uses: record_values, daily_rules, configured_rules
WITH rules AS (
    SELECT *, regexp_replace('.' || key_path, '\.[^.]*$', '') AS owner_path, string_split(key_path, '.')[-1] AS key_name
    FROM (SELECT resource_type, key_path, check_name FROM daily_rules
          UNION SELECT resource_type, key_path, check_name FROM configured_rules)
    WHERE key_path <> '$'
), demands AS (
    SELECT record_no, key_path, check_name, list_append(place, key_name) AS place
    FROM rules JOIN record_values owner USING (resource_type)
    WHERE json_type = 'object' AND replace(path, '[]', '') = owner_path AND NOT contains(path, '[][]')
), examined AS (
    SELECT demands.*, json_type, value FROM demands LEFT JOIN record_values USING (record_no, place)
    WHERE json_type IS DISTINCT FROM 'array'
    UNION ALL
    SELECT demands.*, json_type, value
    FROM demands JOIN (SELECT * REPLACE (place[:-2] AS place) FROM record_values WHERE suffix(path, '[]'))
         USING (record_no, place)
)
SELECT record_no, key_path, check_name
FROM examined
WHERE CASE check_name
    WHEN 'object' THEN json_type = 'object'
    WHEN 'text' THEN json_type = 'string'
    WHEN 'not_empty' THEN value::VARCHAR <> '""'
    WHEN 'integer' THEN json_type IN ('integer', 'boolean')
    WHEN 'positive_integer' THEN json_type IN ('integer', 'boolean') AND try_cast(value AS DOUBLE) > 0
    WHEN 'positive_float' THEN json_type = 'float' AND try_cast(value AS DOUBLE) > 0
END IS NOT TRUE
UNION
SELECT record_no, '$', 'object' FROM raw_records ANTI JOIN json_records USING (record_no)
