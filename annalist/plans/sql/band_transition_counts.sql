-- Customers moving from each band to each band between directly consecutive years.
WITH r AS (SELECT * FROM customer_snapshots WHERE current_fiscal_year BETWEEN 1996 AND 2022),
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
p AS (
    SELECT current_fiscal_year, lag(current_fiscal_year) OVER w AS py,
           lag(performance_category) OVER w AS from_band, performance_category AS to_band
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
)
SELECT current_fiscal_year, from_band, to_band, count(*) AS customers
FROM p WHERE py = current_fiscal_year - 1
GROUP BY current_fiscal_year, from_band, to_band
