-- Stored snapshot rows that disagree with their history, rebuilt from it, and the values stored before.
WITH e AS (
    SELECT *, CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l FROM customer_snapshots
),
x AS (
    SELECT customer_id, dimension_1, source_system, country_of_origin, registration_year, registration_round,
           registration_number, fiscal_data,
           CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good'
                WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS performance_category,
           (current_fiscal_year - l.fiscal_year)::INTEGER AS years_since_last_activity,
           current_fiscal_year, l.fiscal_year = current_fiscal_year AS is_currently_active,
           e.performance_category AS stored_performance_category,
           e.years_since_last_activity AS stored_years_since_last_activity,
           e.is_currently_active AS stored_is_currently_active
    FROM e
)
SELECT * FROM x
WHERE stored_performance_category IS DISTINCT FROM performance_category
   OR stored_years_since_last_activity IS DISTINCT FROM years_since_last_activity
   OR stored_is_currently_active IS DISTINCT FROM is_currently_active
