-- Stored dimension rows whose band label is not a stored band.
SELECT customer_id, start_fiscal_year, current_fiscal_year, performance_category FROM scd_vintages
WHERE performance_category IS NOT NULL AND performance_category NOT IN (SELECT band FROM performance_bands)
