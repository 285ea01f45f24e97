-- The raw records that are one well-formed JSON object. A lookup finds a key's first value, so record
-- has the keys in reverse.
SELECT record_no, resource_type, fetched_at,
       ('{' || array_to_string(list_reverse(list_transform(
           json_keys(parsed), lambda name, i: to_json(name) || ':' || json_extract(parsed, '$.*')[i]
       )), ',') || '}')::JSON AS record,
       parsed
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS parsed FROM raw_records)
-- DuckDB alone would accept NaN, Infinity and trailing commas.
WHERE json_type(parsed) = 'OBJECT'
  AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
