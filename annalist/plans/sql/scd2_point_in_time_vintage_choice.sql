-- Each distinct activity beside the rows in force that year in the newest vintage covering it.
WITH e AS (
    SELECT DISTINCT ON (activity_id) activity_id, customer_id,
           year(activity_ts AT TIME ZONE 'UTC')::INTEGER AS fiscal_year, amount
    FROM activity_records WHERE customer_id IS NOT NULL
),
d AS (SELECT * FROM scd_vintages UNION SELECT * FROM scd_archive),
m AS (
    SELECT e.activity_id, d.current_fiscal_year AS vintage, d.performance_category, d.is_currently_active, d.start_fiscal_year
    FROM e JOIN d
      ON d.customer_id = e.customer_id AND e.fiscal_year BETWEEN d.start_fiscal_year AND d.end_fiscal_year
    QUALIFY d.current_fiscal_year = max(d.current_fiscal_year) OVER (PARTITION BY e.activity_id)
)
SELECT e.*, m.vintage, m.performance_category, m.is_currently_active, m.start_fiscal_year
FROM e LEFT JOIN m ON m.activity_id = e.activity_id
