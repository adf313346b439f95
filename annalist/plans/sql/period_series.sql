-- Every year of the range with its distinct customers in the feed.
SELECT y::INTEGER AS fiscal_period, count(DISTINCT customer_id) AS customers
FROM generate_series(1996, 2022) AS years(y) LEFT JOIN period_facts ON fiscal_period = y
GROUP BY y
