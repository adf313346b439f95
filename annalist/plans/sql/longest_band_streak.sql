-- Per customer, the longest stretch of consecutive years in one band, earliest on ties.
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
flags AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN 0
                WHEN performance_category IS DISTINCT FROM lag(performance_category) OVER w
                  OR current_fiscal_year <> lag(current_fiscal_year) OVER w + 1 THEN 1
                ELSE 0 END AS c
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
),
runs AS (
    SELECT customer_id, any_value(performance_category) AS performance_category,
           min(current_fiscal_year) AS start_fiscal_year, max(current_fiscal_year) AS end_fiscal_year
    FROM (SELECT *, sum(c) OVER (PARTITION BY customer_id ORDER BY current_fiscal_year
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM flags)
    GROUP BY customer_id, k
)
SELECT customer_id, (end_fiscal_year - start_fiscal_year + 1)::INTEGER AS longest_years, performance_category,
       start_fiscal_year, end_fiscal_year
FROM runs
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY end_fiscal_year - start_fiscal_year DESC, start_fiscal_year) = 1
