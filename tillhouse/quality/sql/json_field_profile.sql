-- How often each key path takes each JSON type.
-- uses: record_values
SELECT resource_type, path[2:] AS key_path, json_type, count(*) AS occurrences, count(DISTINCT record_no) AS records
FROM record_values
WHERE len(place) > 0
GROUP BY ALL
