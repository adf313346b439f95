-- Per day, the activities that had happened but not arrived by its end, and their amount.
WITH a AS (
    SELECT DISTINCT ON (activity_id) activity_ts::DATE AS happened, received_at::DATE AS arrived, amount
    FROM activity_records
),
d AS (SELECT unnest(generate_series(DATE '1996-01-01', DATE '2022-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT day, count(happened) AS activities, sum(amount)::DECIMAL(28,2) AS amount
FROM d LEFT JOIN a ON happened <= day AND arrived > day
GROUP BY day
