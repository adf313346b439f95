-- Yearly facts per customer and UTC year rolled up from the activity feed.
WITH e AS (
    SELECT DISTINCT ON (activity_id) * FROM activity_records WHERE customer_id IS NOT NULL
),
y AS (
    SELECT customer_id, year(activity_ts AT TIME ZONE 'UTC')::INTEGER AS fiscal_period,
           count(*)::INTEGER AS total_count,
           (sum(amount) * 0.00003)::DECIMAL(20,7) AS measure_1,
           max(amount)::DECIMAL(20,7) AS measure_2, min(amount)::DECIMAL(20,7) AS measure_3,
           max(segment) AS dimension_1, max(channel) AS source_system, max(country) AS country_of_origin,
           max(status) AS registration_round, min(activity_id)::VARCHAR AS registration_number
    FROM e GROUP BY ALL
)
SELECT customer_id, fiscal_period, total_count, measure_1, measure_2, measure_3, dimension_1, source_system,
       country_of_origin, (min(fiscal_period) OVER (PARTITION BY customer_id))::VARCHAR AS registration_year,
       registration_round, registration_number
FROM y
