-- Valid and invalid records per configured spec.
-- uses: configured_rules, failed_checks
WITH specs AS (
    SELECT spec_name, resource_type,
           bool_and(check_name IN ('integer', 'positive_integer', 'positive_float', 'text', 'not_empty')) AS supported
    FROM spec_rules GROUP BY ALL
), rejections AS (
    SELECT DISTINCT spec_name, resource_type, record_no, true AS failed
    FROM configured_rules JOIN failed_checks USING (key_path, check_name)
)
SELECT spec_name, resource_type, supported,
       CASE WHEN supported THEN count(raw_records.record_no) - count(failed) END AS valid_records,
       CASE WHEN supported THEN count(failed) END AS invalid_records
FROM specs LEFT JOIN raw_records USING (resource_type) LEFT JOIN rejections USING (spec_name, resource_type, record_no)
GROUP BY spec_name, resource_type, supported
