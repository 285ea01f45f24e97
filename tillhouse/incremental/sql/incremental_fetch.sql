-- New and late cart changes per landing date, by the high-water mark of the dates before.
WITH landed AS (
    SELECT DISTINCT change_no, modified_at, make_timestamp(epoch_us(fetched_at))::DATE AS run_date FROM cart_changes
), marks AS (
    SELECT *, lag(mark_after) OVER (ORDER BY run_date) AS mark_before
    FROM (SELECT DISTINCT run_date, max(modified_at) OVER (ORDER BY run_date) AS mark_after FROM landed)
)
SELECT run_date, mark_before, count(*) FILTER (mark_before IS NULL OR modified_at > mark_before) AS new_rows,
       count(*) FILTER (modified_at <= mark_before) AS late_rows, mark_after
FROM landed JOIN marks USING (run_date)
GROUP BY ALL
