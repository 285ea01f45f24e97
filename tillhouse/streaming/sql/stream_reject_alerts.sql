-- Records, rejects and the alert per resource and date.
-- uses: record_verdicts
SELECT resource_type, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS records,
       count(*) FILTER (NOT is_valid) AS rejected, records >= 10 AND 5 * rejected > records AS alert
FROM record_verdicts
GROUP BY 1, 2
