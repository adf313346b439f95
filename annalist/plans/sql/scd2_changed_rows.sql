-- Old and new version of each changed customer as dimension columns.
WITH p AS (
    SELECT DISTINCT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year
    FROM scd_vintages WHERE current_fiscal_year = 2021
),
pr AS (SELECT *, row_number() OVER () AS rid FROM p),
sd AS (SELECT DISTINCT * FROM customer_snapshots WHERE current_fiscal_year = 2022),
q AS (
    SELECT customer_id FROM p
    WHERE (performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad'))
       OR end_fiscal_year < start_fiscal_year OR end_fiscal_year > 2021
    UNION
    SELECT a.customer_id FROM pr a JOIN pr b
      ON a.customer_id = b.customer_id AND a.rid < b.rid
     AND a.start_fiscal_year <= b.end_fiscal_year AND b.start_fiscal_year <= a.end_fiscal_year
    UNION
    SELECT customer_id FROM sd
    WHERE performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad')
    UNION
    SELECT customer_id FROM sd GROUP BY customer_id HAVING count(*) > 1
),
okp AS (SELECT * FROM p WHERE customer_id NOT IN (SELECT customer_id FROM q)),
o AS (SELECT * FROM okp WHERE end_fiscal_year = 2021),
s AS (
    SELECT customer_id, performance_category, is_currently_active FROM sd
    WHERE customer_id NOT IN (SELECT customer_id FROM q)
),
j AS (
    SELECT s.customer_id, s.performance_category, s.is_currently_active,
           o.performance_category AS previous_performance_category,
           o.is_currently_active AS previous_is_currently_active,
           o.start_fiscal_year, o.end_fiscal_year,
           o.customer_id IS NOT NULL AS has_open,
           s.performance_category IS NOT DISTINCT FROM o.performance_category
             AND s.is_currently_active IS NOT DISTINCT FROM o.is_currently_active AS same
    FROM s LEFT JOIN o USING (customer_id)
)
SELECT customer_id, previous_performance_category AS performance_category,
       previous_is_currently_active AS is_currently_active, start_fiscal_year, end_fiscal_year
FROM j WHERE has_open AND NOT same
UNION ALL
SELECT customer_id, performance_category, is_currently_active, 2022, 2022 FROM j WHERE has_open AND NOT same
