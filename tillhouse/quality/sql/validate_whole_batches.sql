-- The verdict on each delivered batch.
-- uses: record_verdicts
SELECT batch_id, resource_type, count(*) AS records, count(*) FILTER (NOT is_valid) AS invalid_records,
       min(record_no) FILTER (NOT is_valid) AS first_invalid, bool_and(is_valid) AS accepted
FROM record_verdicts
GROUP BY ALL
