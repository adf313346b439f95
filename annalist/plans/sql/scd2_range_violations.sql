-- Impossible ranges, and unordered pairs of distinct rows of one customer and vintage that overlap.
WITH d AS (SELECT DISTINCT * FROM scd_vintages)
SELECT customer_id, current_fiscal_year, 'bad_range' AS issue, NULL::INTEGER AS start_fiscal_year,
       NULL::INTEGER AS end_fiscal_year, NULL::INTEGER AS other_start_fiscal_year, NULL::INTEGER AS other_end_fiscal_year
FROM d WHERE end_fiscal_year < start_fiscal_year OR end_fiscal_year > current_fiscal_year
UNION ALL
SELECT a.customer_id, a.current_fiscal_year, 'overlap', a.start_fiscal_year, a.end_fiscal_year,
       b.start_fiscal_year, b.end_fiscal_year
FROM d a JOIN d b
  ON a.customer_id = b.customer_id AND a.current_fiscal_year = b.current_fiscal_year
 AND (a.start_fiscal_year, a.end_fiscal_year, a.performance_category, a.is_currently_active)
   < (b.start_fiscal_year, b.end_fiscal_year, b.performance_category, b.is_currently_active)
 AND a.start_fiscal_year <= a.end_fiscal_year AND b.start_fiscal_year <= b.end_fiscal_year
 AND a.start_fiscal_year <= b.end_fiscal_year AND b.start_fiscal_year <= a.end_fiscal_year
