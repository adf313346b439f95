-- Each distinct activity beside the vintage-2021 dimension rows in force for its customer that year.
WITH e AS (
    SELECT DISTINCT ON (activity_id) activity_id, customer_id,
           year(activity_ts AT TIME ZONE 'UTC')::INTEGER AS fiscal_year, amount
    FROM activity_records WHERE customer_id IS NOT NULL
),
d AS (SELECT DISTINCT * FROM scd_vintages WHERE current_fiscal_year = 2021)
SELECT e.activity_id, e.customer_id, e.fiscal_year, e.amount, d.performance_category, d.is_currently_active,
       d.start_fiscal_year
FROM e LEFT JOIN d
  ON d.customer_id = e.customer_id AND e.fiscal_year BETWEEN d.start_fiscal_year AND d.end_fiscal_year
