-- Per customer and spine year, years since the latest fact and whether it is this year.
WITH f AS (SELECT * FROM period_facts WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM f),
m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM d GROUP BY customer_id, fiscal_period),
top AS (SELECT d.* FROM d JOIN m USING (customer_id, fiscal_period) WHERE d.received_at = m.mr),
clean AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1),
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
)
SELECT customer_id, fiscal_period, (fiscal_period - l.fiscal_year)::INTEGER AS years_since_last_activity,
       l.fiscal_year = fiscal_period AS is_currently_active
FROM latest
