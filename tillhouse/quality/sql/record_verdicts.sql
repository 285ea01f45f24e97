-- Each raw record of the daily resources with the rules that it fails, in the order of its spec.
-- uses: daily_rules, failed_checks
SELECT record_no, batch_id, resource_type, fetched_at,
       list(key_path ORDER BY rule_no) FILTER (failed) AS failed_keys, count(failed) = 0 AS is_valid
FROM raw_records
JOIN daily_rules USING (resource_type)
LEFT JOIN (SELECT *, true AS failed FROM failed_checks) USING (record_no, key_path, check_name)
GROUP BY ALL
