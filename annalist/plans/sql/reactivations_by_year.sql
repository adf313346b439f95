-- Per year 1996-2022, reactivated customers and active customers.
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
),
p AS (
    SELECT current_fiscal_year, is_currently_active AS a, lag(is_currently_active) OVER w AS pa
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
),
c AS (
    SELECT current_fiscal_year, count(*) FILTER (WHERE a AND pa = false) AS reactivated,
           count(*) FILTER (WHERE a) AS active
    FROM p GROUP BY current_fiscal_year
)
SELECT y.y::INTEGER AS current_fiscal_year, coalesce(c.reactivated, 0)::BIGINT AS reactivated,
       coalesce(c.active, 0)::BIGINT AS active
FROM range(1996, 2023) y(y) LEFT JOIN c ON c.current_fiscal_year = y.y
