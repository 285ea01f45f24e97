-- Every landed page with its items, which are null if the page is not readable.
SELECT * EXCLUDE (body, content), CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS items
FROM (
    SELECT *, json_extract(body, '$.*')[-list_position(list_reverse(json_keys(body)), resource_type)] AS content
    FROM (
        -- DuckDB alone would accept NaN, Infinity and trailing commas.
        SELECT * REPLACE (
            CASE WHEN http_status = 200 AND json_valid(body)
                  AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN body END AS body
        )
        FROM api_pages
    )
)
