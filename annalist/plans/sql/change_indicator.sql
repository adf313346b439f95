-- Clean snapshot rows with one flag: band or activity flag changed since the previous row.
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
                  OR is_currently_active IS DISTINCT FROM lag(is_currently_active) OVER w THEN 1
                ELSE 0 END AS change_indicator
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
),
streaks AS (
    SELECT *, sum(change_indicator) OVER (PARTITION BY customer_id ORDER BY current_fiscal_year
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS streak_identifier
    FROM flags
)
SELECT customer_id, current_fiscal_year, performance_category, is_currently_active, change_indicator FROM flags
