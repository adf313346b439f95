-- Stored snapshot rows whose band label is not a stored band.
SELECT customer_id, current_fiscal_year, performance_category FROM customer_snapshots
WHERE performance_category IS NOT NULL AND performance_category NOT IN (SELECT band FROM performance_bands)
