-- Buyers, sales and retention per week of first purchase and weeks since.
-- uses: sold_lines
WITH dated AS (
    SELECT *, date_trunc('week', min(sale_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM sold_lines WHERE sale_date IS NOT NULL
), weekly AS (
    SELECT cohort_week, ((sale_date - cohort_week) // 7)::INTEGER AS week_no,
           count(DISTINCT user_id) AS buyers, sum(amount) AS total_amount
    FROM dated GROUP BY ALL
)
SELECT *, buyers / max(buyers) OVER (PARTITION BY cohort_week) AS retention FROM weekly
