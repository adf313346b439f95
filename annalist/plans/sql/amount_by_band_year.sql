-- Activities and their total amount per year and band in force at the time.
WITH e AS (
    SELECT DISTINCT ON (activity_id) activity_id, customer_id,
           year(activity_ts AT TIME ZONE 'UTC')::INTEGER AS fiscal_year, amount
    FROM activity_records WHERE customer_id IS NOT NULL
),
d AS (SELECT DISTINCT * FROM scd_vintages WHERE current_fiscal_year = 2021),
pit AS (
    SELECT DISTINCT e.activity_id, e.fiscal_year, e.amount, d.performance_category
    FROM e LEFT JOIN d
      ON d.customer_id = e.customer_id AND e.fiscal_year BETWEEN d.start_fiscal_year AND d.end_fiscal_year
)
SELECT fiscal_year, performance_category, count(*) AS activities, sum(amount)::DECIMAL(28,2) AS total_amount
FROM pit GROUP BY fiscal_year, performance_category
