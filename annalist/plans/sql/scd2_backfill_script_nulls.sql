-- Vintage 2021 where only a plain, non-NULL difference starts a run; runs are split by value.
WITH r AS (SELECT * FROM customer_snapshots WHERE current_fiscal_year <= 2021),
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
           CASE WHEN coalesce(performance_category <> lag(performance_category) OVER w, false)
                  OR coalesce(is_currently_active <> lag(is_currently_active) OVER w, false) THEN 1 ELSE 0 END
               AS change_indicator
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
),
streaks AS (
    SELECT *, sum(change_indicator) OVER (PARTITION BY customer_id ORDER BY current_fiscal_year
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
    FROM flags
)
SELECT customer_id, performance_category, is_currently_active,
       min(current_fiscal_year) AS start_fiscal_year, max(current_fiscal_year) AS end_fiscal_year,
       2021 AS current_fiscal_year
FROM streaks GROUP BY customer_id, streak, performance_category, is_currently_active
