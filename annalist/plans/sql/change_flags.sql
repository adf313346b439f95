-- Clean snapshot rows with previous values and one change flag per tracked column.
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
    SELECT customer_id, current_fiscal_year, performance_category, is_currently_active,
           lag(performance_category) OVER w AS previous_performance_category,
           lag(is_currently_active) OVER w AS previous_is_currently_active,
           row_number() OVER w AS rn
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
)
SELECT customer_id, current_fiscal_year, performance_category, is_currently_active,
       previous_performance_category, previous_is_currently_active,
       CASE WHEN rn > 1 AND performance_category IS DISTINCT FROM previous_performance_category THEN 1 ELSE 0 END
           AS performance_category_change_indicator,
       CASE WHEN rn > 1 AND is_currently_active IS DISTINCT FROM previous_is_currently_active THEN 1 ELSE 0 END
           AS is_currently_active_change_indicator
FROM p
