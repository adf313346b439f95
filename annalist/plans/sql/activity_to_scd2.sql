-- Dimension vintage 2022 built from snapshots of the yearly facts rolled up from the activity feed.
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
),
clean AS (
SELECT customer_id, fiscal_period, total_count, measure_1, measure_2, measure_3, dimension_1, source_system,
       country_of_origin, (min(fiscal_period) OVER (PARTITION BY customer_id))::VARCHAR AS registration_year,
       registration_round, registration_number
FROM y
),
fs AS (SELECT customer_id, min(fiscal_period)::INTEGER AS first_fiscal_period FROM clean GROUP BY customer_id),
spine AS (
    SELECT customer_id, first_fiscal_period,
           unnest(generate_series(greatest(first_fiscal_period, 1996), 2022))::INTEGER AS fiscal_period
    FROM fs WHERE first_fiscal_period <= 2022
),
hist AS (
    SELECT s.customer_id, s.fiscal_period,
           coalesce(
               list({'fiscal_year': c.fiscal_period, 'total_count': c.total_count, 'measure_1': c.measure_1,
                     'measure_2': c.measure_2, 'measure_3': c.measure_3} ORDER BY c.fiscal_period)
                   FILTER (WHERE c.fiscal_period IS NOT NULL),
               []) AS fiscal_data
    FROM spine s
    LEFT JOIN clean c ON c.customer_id = s.customer_id AND c.fiscal_period BETWEEN 1996 AND s.fiscal_period
    GROUP BY s.customer_id, s.fiscal_period
),
latest AS (
    SELECT customer_id, fiscal_period, fiscal_data,
           CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l
    FROM hist
),
attrs AS (
    SELECT customer_id, max(dimension_1) AS dimension_1, max(source_system) AS source_system,
           max(country_of_origin) AS country_of_origin, max(registration_year) AS registration_year,
           max(registration_round) AS registration_round, max(registration_number) AS registration_number
    FROM clean GROUP BY customer_id
),
snaps AS (
SELECT a.customer_id, a.dimension_1, a.source_system, a.country_of_origin, a.registration_year,
       a.registration_round, a.registration_number, t.fiscal_data, CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good' WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS performance_category,
       (t.fiscal_period - l.fiscal_year)::INTEGER AS years_since_last_activity,
       t.fiscal_period AS current_fiscal_year, l.fiscal_year = t.fiscal_period AS is_currently_active
FROM latest t JOIN attrs a USING (customer_id)
),
v2022_s AS (
    SELECT customer_id, current_fiscal_year, performance_category, is_currently_active
    FROM snaps WHERE current_fiscal_year <= 2022
),
v2022_flags AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN 0
                WHEN performance_category IS DISTINCT FROM lag(performance_category) OVER w
                  OR is_currently_active IS DISTINCT FROM lag(is_currently_active) OVER w THEN 1
                ELSE 0 END AS c
    FROM v2022_s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
),
v2022 AS (
    SELECT customer_id, any_value(performance_category) AS performance_category,
           any_value(is_currently_active) AS is_currently_active,
           min(current_fiscal_year) AS start_fiscal_year, max(current_fiscal_year) AS end_fiscal_year,
           2022 AS current_fiscal_year
    FROM (SELECT *, sum(c) OVER (PARTITION BY customer_id ORDER BY current_fiscal_year
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM v2022_flags)
    GROUP BY customer_id, k
)
SELECT * FROM v2022
