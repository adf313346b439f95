-- The customer-year spine with each year's cleaned fact attached.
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
)
SELECT s.customer_id, s.fiscal_period, c.customer_id IS NOT NULL AS is_present,
       c.total_count, c.measure_1, c.measure_2, c.measure_3
FROM spine s LEFT JOIN clean c USING (customer_id, fiscal_period)
