-- Each version once per run of consecutive vintages holding it; an open run's end is NULL.
WITH d AS (SELECT DISTINCT * FROM (SELECT * FROM scd_vintages UNION ALL SELECT * FROM scd_archive)),
v AS (
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year,
           nullif(end_fiscal_year, current_fiscal_year) AS end_fiscal_year, current_fiscal_year AS v
    FROM d
),
r AS (
    SELECT *, v - row_number() OVER (PARTITION BY customer_id, performance_category, is_currently_active,
                                     start_fiscal_year, end_fiscal_year ORDER BY v) AS run
    FROM v
)
SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year,
       min(v) AS first_vintage, max(v) AS last_vintage
FROM r GROUP BY customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year, run
