-- The verdict on each raw user.
-- uses: record_verdicts
SELECT record_no, is_valid, failed_keys[1] AS failed_key FROM record_verdicts WHERE resource_type = 'users'
