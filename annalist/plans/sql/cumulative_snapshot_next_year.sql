-- The 2023 snapshot rows from the stored 2022 rows and the cleaned 2023 facts.
WITH f AS (SELECT * FROM period_facts WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM f),
m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM d GROUP BY customer_id, fiscal_period),
top AS (SELECT d.* FROM d JOIN m USING (customer_id, fiscal_period) WHERE d.received_at = m.mr),
clean AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1),
p AS (SELECT DISTINCT * FROM customer_snapshots WHERE current_fiscal_year = 2022),
blocked AS (SELECT customer_id FROM p GROUP BY customer_id HAVING count(*) > 1),
prev AS (SELECT * FROM p WHERE customer_id NOT IN (SELECT customer_id FROM blocked)),
new AS (
    SELECT * FROM clean WHERE fiscal_period = 2023 AND customer_id NOT IN (SELECT customer_id FROM blocked)
),
j AS (
    SELECT coalesce(prev.customer_id, new.customer_id) AS customer_id,
           greatest(prev.dimension_1, new.dimension_1) AS dimension_1,
           greatest(prev.source_system, new.source_system) AS source_system,
           greatest(prev.country_of_origin, new.country_of_origin) AS country_of_origin,
           greatest(prev.registration_year, new.registration_year) AS registration_year,
           greatest(prev.registration_round, new.registration_round) AS registration_round,
           greatest(prev.registration_number, new.registration_number) AS registration_number,
           list_concat(
               coalesce(prev.fiscal_data, []),
               CASE WHEN new.customer_id IS NULL THEN []
                    ELSE [{'fiscal_year': new.fiscal_period, 'total_count': new.total_count, 'measure_1': new.measure_1,
                           'measure_2': new.measure_2, 'measure_3': new.measure_3}] END
           ) AS fiscal_data
    FROM prev FULL OUTER JOIN new ON prev.customer_id = new.customer_id
),
e AS (SELECT *, CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l FROM j)
SELECT customer_id, dimension_1, source_system, country_of_origin, registration_year, registration_round,
       registration_number, fiscal_data,
       CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good' WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS performance_category,
       (2023 - l.fiscal_year)::INTEGER AS years_since_last_activity, 2023 AS current_fiscal_year,
       l.fiscal_year = 2023 AS is_currently_active
FROM e
