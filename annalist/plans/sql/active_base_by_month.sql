-- Per month, customers with an activity in it or the eleven months before, against the month before.
WITH m AS (SELECT unnest(generate_series(DATE '1995-12-01', DATE '2022-12-01', INTERVAL 1 MONTH))::DATE AS month),
a AS (SELECT DISTINCT customer_id, date_trunc('month', activity_ts)::DATE AS month FROM activity_records WHERE customer_id IS NOT NULL),
base AS (
    SELECT DISTINCT m.month, a.customer_id
    FROM m JOIN a ON a.month <= m.month AND a.month > m.month - INTERVAL 12 MONTH
),
both_months AS (
    SELECT coalesce(now.month, (before.month + INTERVAL 1 MONTH)::DATE) AS month, now.customer_id AS now, before.customer_id AS before
    FROM base now FULL JOIN base before ON now.customer_id = before.customer_id AND now.month = before.month + INTERVAL 1 MONTH
)
SELECT m.month, count(now) AS active_customers, count(*) FILTER (now IS NOT NULL AND before IS NULL) AS gained,
       count(*) FILTER (now IS NULL AND before IS NOT NULL) AS lost
FROM m LEFT JOIN both_months USING (month)
WHERE m.month >= DATE '1996-01-01'
GROUP BY m.month
