-- The top-level fields that are usual in only one of two successive weeks.
-- uses: record_values
WITH dated AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start FROM record_values
), weeks AS (
    SELECT resource_type, week_start, count(*) AS records,
           row_number() OVER (PARTITION BY resource_type ORDER BY week_start) AS week_no
    FROM dated WHERE len(place) = 0 GROUP BY resource_type, week_start
), usual AS (
    SELECT resource_type, week_no, place[1] AS key_name, json_type
    FROM dated JOIN weeks USING (resource_type, week_start)
    WHERE len(place) = 1 GROUP BY ALL HAVING 2 * count(*) > max(records)
), usual_before AS (
    SELECT * REPLACE (week_no + 1 AS week_no) FROM usual
)
SELECT resource_type, week_start, key_name, json_type, drift
FROM (SELECT *, 'appeared' AS drift FROM (FROM usual EXCEPT FROM usual_before)
      UNION ALL SELECT *, 'vanished' FROM (FROM usual_before EXCEPT FROM usual))
JOIN weeks USING (resource_type, week_no)
WHERE week_no > 1
