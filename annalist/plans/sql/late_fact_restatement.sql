-- Snapshot rows that facts received on or after 2023-07-01 change, with key values before and after.
WITH b_f AS (SELECT * FROM (SELECT * FROM period_facts WHERE received_at < TIMESTAMPTZ '2023-07-01 00:00:00+00') WHERE customer_id IS NOT NULL),
b_d AS (SELECT DISTINCT * FROM b_f),
b_m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM b_d GROUP BY customer_id, fiscal_period),
b_top AS (SELECT b_d.* FROM b_d JOIN b_m USING (customer_id, fiscal_period) WHERE b_d.received_at = b_m.mr),
b_clean AS (SELECT * FROM b_top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1),
b_fs AS (SELECT customer_id, min(fiscal_period)::INTEGER AS first_fiscal_period FROM b_clean GROUP BY customer_id),
b_spine AS (
    SELECT customer_id, first_fiscal_period,
           unnest(generate_series(greatest(first_fiscal_period, 1996), 2022))::INTEGER AS fiscal_period
    FROM b_fs WHERE first_fiscal_period <= 2022
),
b_hist AS (
    SELECT s.customer_id, s.fiscal_period,
           coalesce(
               list({'fiscal_year': c.fiscal_period, 'total_count': c.total_count, 'measure_1': c.measure_1,
                     'measure_2': c.measure_2, 'measure_3': c.measure_3} ORDER BY c.fiscal_period)
                   FILTER (WHERE c.fiscal_period IS NOT NULL),
               []) AS fiscal_data
    FROM b_spine s
    LEFT JOIN b_clean c ON c.customer_id = s.customer_id AND c.fiscal_period BETWEEN 1996 AND s.fiscal_period
    GROUP BY s.customer_id, s.fiscal_period
),
b_latest AS (
    SELECT customer_id, fiscal_period, fiscal_data,
           CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l
    FROM b_hist
),
b_attrs AS (
    SELECT customer_id, max(dimension_1) AS dimension_1, max(source_system) AS source_system,
           max(country_of_origin) AS country_of_origin, max(registration_year) AS registration_year,
           max(registration_round) AS registration_round, max(registration_number) AS registration_number
    FROM b_clean GROUP BY customer_id
),
b_snaps AS (
SELECT a.customer_id, a.dimension_1, a.source_system, a.country_of_origin, a.registration_year,
       a.registration_round, a.registration_number, t.fiscal_data, CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good' WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS performance_category,
       (t.fiscal_period - l.fiscal_year)::INTEGER AS years_since_last_activity,
       t.fiscal_period AS current_fiscal_year, l.fiscal_year = t.fiscal_period AS is_currently_active
FROM b_latest t JOIN b_attrs a USING (customer_id)
),
a_f AS (SELECT * FROM period_facts WHERE customer_id IS NOT NULL),
a_d AS (SELECT DISTINCT * FROM a_f),
a_m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM a_d GROUP BY customer_id, fiscal_period),
a_top AS (SELECT a_d.* FROM a_d JOIN a_m USING (customer_id, fiscal_period) WHERE a_d.received_at = a_m.mr),
a_clean AS (SELECT * FROM a_top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1),
a_fs AS (SELECT customer_id, min(fiscal_period)::INTEGER AS first_fiscal_period FROM a_clean GROUP BY customer_id),
a_spine AS (
    SELECT customer_id, first_fiscal_period,
           unnest(generate_series(greatest(first_fiscal_period, 1996), 2022))::INTEGER AS fiscal_period
    FROM a_fs WHERE first_fiscal_period <= 2022
),
a_hist AS (
    SELECT s.customer_id, s.fiscal_period,
           coalesce(
               list({'fiscal_year': c.fiscal_period, 'total_count': c.total_count, 'measure_1': c.measure_1,
                     'measure_2': c.measure_2, 'measure_3': c.measure_3} ORDER BY c.fiscal_period)
                   FILTER (WHERE c.fiscal_period IS NOT NULL),
               []) AS fiscal_data
    FROM a_spine s
    LEFT JOIN a_clean c ON c.customer_id = s.customer_id AND c.fiscal_period BETWEEN 1996 AND s.fiscal_period
    GROUP BY s.customer_id, s.fiscal_period
),
a_latest AS (
    SELECT customer_id, fiscal_period, fiscal_data,
           CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l
    FROM a_hist
),
a_attrs AS (
    SELECT customer_id, max(dimension_1) AS dimension_1, max(source_system) AS source_system,
           max(country_of_origin) AS country_of_origin, max(registration_year) AS registration_year,
           max(registration_round) AS registration_round, max(registration_number) AS registration_number
    FROM a_clean GROUP BY customer_id
),
a_snaps AS (
SELECT a.customer_id, a.dimension_1, a.source_system, a.country_of_origin, a.registration_year,
       a.registration_round, a.registration_number, t.fiscal_data, CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good' WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS performance_category,
       (t.fiscal_period - l.fiscal_year)::INTEGER AS years_since_last_activity,
       t.fiscal_period AS current_fiscal_year, l.fiscal_year = t.fiscal_period AS is_currently_active
FROM a_latest t JOIN a_attrs a USING (customer_id)
),
j AS (
    SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
           coalesce(b.current_fiscal_year, a.current_fiscal_year) AS current_fiscal_year,
           CASE WHEN b.customer_id IS NULL THEN 'new'
                WHEN a.customer_id IS NULL THEN 'gone'
                WHEN b.dimension_1 IS DISTINCT FROM a.dimension_1
                  OR b.source_system IS DISTINCT FROM a.source_system
                  OR b.country_of_origin IS DISTINCT FROM a.country_of_origin
                  OR b.registration_year IS DISTINCT FROM a.registration_year
                  OR b.registration_round IS DISTINCT FROM a.registration_round
                  OR b.registration_number IS DISTINCT FROM a.registration_number
                  OR b.fiscal_data IS DISTINCT FROM a.fiscal_data
                  OR b.performance_category IS DISTINCT FROM a.performance_category
                  OR b.years_since_last_activity IS DISTINCT FROM a.years_since_last_activity
                  OR b.is_currently_active IS DISTINCT FROM a.is_currently_active THEN 'changed' END AS change,
           b.performance_category AS performance_category_before, a.performance_category AS performance_category_after,
           b.is_currently_active AS is_currently_active_before, a.is_currently_active AS is_currently_active_after,
           b.years_since_last_activity AS years_since_last_activity_before,
           a.years_since_last_activity AS years_since_last_activity_after,
           CASE WHEN b.customer_id IS NOT NULL THEN len(b.fiscal_data) END::INTEGER AS history_entries_before,
           CASE WHEN a.customer_id IS NOT NULL THEN len(a.fiscal_data) END::INTEGER AS history_entries_after
    FROM b_snaps b FULL OUTER JOIN a_snaps a
      ON b.customer_id = a.customer_id AND b.current_fiscal_year = a.current_fiscal_year
)
SELECT * FROM j WHERE change IS NOT NULL
