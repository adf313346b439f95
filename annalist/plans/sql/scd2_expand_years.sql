-- Distinct vintage-2021 rows expanded to one row per covered year.
WITH d AS (SELECT DISTINCT * FROM scd_vintages WHERE current_fiscal_year = 2021)
SELECT customer_id, unnest(generate_series(start_fiscal_year, end_fiscal_year))::INTEGER AS fiscal_year,
       performance_category, is_currently_active
FROM d WHERE start_fiscal_year <= end_fiscal_year
