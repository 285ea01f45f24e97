-- Per daily rule, the records that fail it and those that fail nothing else.
-- uses: daily_rules, record_verdicts
SELECT resource_type, key_path AS rule_key, count(*) FILTER (list_contains(failed_keys, key_path)) AS failures,
       count(*) FILTER (failed_keys = [key_path]) AS sole_failures
FROM daily_rules LEFT JOIN record_verdicts USING (resource_type)
GROUP BY ALL
