-- Clean snapshot rows beside the customer's previous row's band and flag.
WITH r AS (SELECT * FROM customer_snapshots WHERE current_fiscal_year BETWEEN 1996 AND 2022),
d AS (SELECT DISTINCT * FROM r),
q AS (
    SELECT customer_id FROM d GROUP BY customer_id, current_fiscal_year HAVING count(*) > 1
    UNION
    SELECT customer_id FROM d
    WHERE performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad')
),
s AS (
    SELECT customer_id, current_fiscal_year, performance_category, is_currently_active
    FROM d WHERE customer_id NOT IN (SELECT customer_id FROM q)
)
SELECT customer_id, current_fiscal_year, performance_category, is_currently_active,
       lag(performance_category) OVER w AS previous_performance_category,
       lag(is_currently_active) OVER w AS previous_is_currently_active
FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
