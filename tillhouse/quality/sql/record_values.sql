-- Every value of the well-formed records, the root included. Of a key given twice only the last is walked.
-- uses: json_records
WITH RECURSIVE walk AS (
    SELECT record_no, resource_type, fetched_at, []::VARCHAR[] AS place, '' AS path, parsed AS value FROM json_records
    UNION ALL
    SELECT record_no, resource_type, fetched_at, list_append(place, child.key),
           walk.path || CASE json_type(walk.value) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
           arg_max(child.value, child.id)
    FROM walk, json_each(walk.value) child
    WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
    GROUP BY ALL
)
SELECT *, CASE WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
               WHEN json_type(value) = 'DOUBLE' THEN 'float'
               WHEN json_type(value) = 'VARCHAR' THEN 'string'
               ELSE lower(json_type(value)) END AS json_type
FROM walk
