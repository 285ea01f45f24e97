-- Buyers, big spenders, items and spending per city.
-- uses: user_spend_report
SELECT city, count(*) AS buyers, count(*) FILTER (spent >= 10000) AS big_spenders,
       sum(items)::BIGINT AS total_items, sum(spent) AS total_spent
FROM (SELECT city, user_id, max(total_items) AS items, max(total_spent) AS spent FROM user_spend_report GROUP BY ALL)
GROUP BY ALL
