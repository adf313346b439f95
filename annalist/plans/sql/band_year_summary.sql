-- Distinct customers and active customers per year and stored band label.
SELECT current_fiscal_year, performance_category, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE is_currently_active) AS active_customers
FROM customer_snapshots GROUP BY current_fiscal_year, performance_category
