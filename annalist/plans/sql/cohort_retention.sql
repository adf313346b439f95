-- Per first active year: customers of the cohort, and how many are active each year after, up to 2022.
WITH a AS (
    SELECT DISTINCT customer_id, e.fiscal_year AS y
    FROM (SELECT customer_id, unnest(fiscal_data) AS e FROM customer_snapshots)
    WHERE e.fiscal_year <= 2022
),
c AS (SELECT customer_id, min(y) AS cohort_year FROM a GROUP BY customer_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_customers FROM c GROUP BY cohort_year),
spine AS (SELECT *, unnest(generate_series(cohort_year, 2022))::INTEGER AS y FROM sizes)
SELECT s.cohort_year, (s.y - s.cohort_year)::INTEGER AS years_since_first, s.cohort_customers,
       count(m.customer_id) AS active_customers, count(m.customer_id) / s.cohort_customers AS retention_rate
FROM spine s
LEFT JOIN (SELECT cohort_year, y, customer_id FROM a JOIN c USING (customer_id)) m USING (cohort_year, y)
GROUP BY s.cohort_year, s.y, s.cohort_customers
