-- Stored vintage 2020 brought to vintage 2022 by two yearly increments, quarantine judged at each step.
WITH p1 AS (
    SELECT DISTINCT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year
    FROM scd_vintages WHERE current_fiscal_year = 2020
),
pr1 AS (SELECT *, row_number() OVER () AS rid FROM p1),
sd1 AS (SELECT DISTINCT * FROM customer_snapshots WHERE current_fiscal_year = 2021),
q1 AS (
    SELECT customer_id FROM p1
    WHERE (performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad'))
       OR end_fiscal_year < start_fiscal_year OR end_fiscal_year > 2020
    UNION
    SELECT a.customer_id FROM pr1 a JOIN pr1 b
      ON a.customer_id = b.customer_id AND a.rid < b.rid
     AND a.start_fiscal_year <= b.end_fiscal_year AND b.start_fiscal_year <= a.end_fiscal_year
    UNION
    SELECT customer_id FROM sd1
    WHERE performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad')
    UNION
    SELECT customer_id FROM sd1 GROUP BY customer_id HAVING count(*) > 1
),
okp1 AS (SELECT * FROM p1 WHERE customer_id NOT IN (SELECT customer_id FROM q1)),
o1 AS (SELECT * FROM okp1 WHERE end_fiscal_year = 2020),
s1 AS (
    SELECT customer_id, performance_category, is_currently_active FROM sd1
    WHERE customer_id NOT IN (SELECT customer_id FROM q1)
),
j1 AS (
    SELECT s.customer_id, s.performance_category, s.is_currently_active,
           o.performance_category AS previous_performance_category,
           o.is_currently_active AS previous_is_currently_active,
           o.start_fiscal_year, o.end_fiscal_year,
           o.customer_id IS NOT NULL AS has_open,
           s.performance_category IS NOT DISTINCT FROM o.performance_category
             AND s.is_currently_active IS NOT DISTINCT FROM o.is_currently_active AS same
    FROM s1 s LEFT JOIN o1 o USING (customer_id)
),
v1 AS (
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year, 2021 AS current_fiscal_year
    FROM okp1 WHERE end_fiscal_year < 2020
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, 2021, 2021 FROM j1 WHERE has_open AND same
    UNION ALL
    SELECT customer_id, previous_performance_category, previous_is_currently_active, start_fiscal_year, end_fiscal_year, 2021
    FROM j1 WHERE has_open AND NOT same
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, 2021, 2021, 2021 FROM j1 WHERE NOT has_open OR NOT same
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year, 2021
    FROM o1 WHERE customer_id NOT IN (SELECT customer_id FROM s1)
),
p2 AS (
    SELECT DISTINCT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year
    FROM v1
),
pr2 AS (SELECT *, row_number() OVER () AS rid FROM p2),
sd2 AS (SELECT DISTINCT * FROM customer_snapshots WHERE current_fiscal_year = 2022),
q2 AS (
    SELECT customer_id FROM p2
    WHERE (performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad'))
       OR end_fiscal_year < start_fiscal_year OR end_fiscal_year > 2021
    UNION
    SELECT a.customer_id FROM pr2 a JOIN pr2 b
      ON a.customer_id = b.customer_id AND a.rid < b.rid
     AND a.start_fiscal_year <= b.end_fiscal_year AND b.start_fiscal_year <= a.end_fiscal_year
    UNION
    SELECT customer_id FROM sd2
    WHERE performance_category IS NOT NULL AND performance_category NOT IN ('star', 'good', 'average', 'bad')
    UNION
    SELECT customer_id FROM sd2 GROUP BY customer_id HAVING count(*) > 1
),
okp2 AS (SELECT * FROM p2 WHERE customer_id NOT IN (SELECT customer_id FROM q2)),
o2 AS (SELECT * FROM okp2 WHERE end_fiscal_year = 2021),
s2 AS (
    SELECT customer_id, performance_category, is_currently_active FROM sd2
    WHERE customer_id NOT IN (SELECT customer_id FROM q2)
),
j2 AS (
    SELECT s.customer_id, s.performance_category, s.is_currently_active,
           o.performance_category AS previous_performance_category,
           o.is_currently_active AS previous_is_currently_active,
           o.start_fiscal_year, o.end_fiscal_year,
           o.customer_id IS NOT NULL AS has_open,
           s.performance_category IS NOT DISTINCT FROM o.performance_category
             AND s.is_currently_active IS NOT DISTINCT FROM o.is_currently_active AS same
    FROM s2 s LEFT JOIN o2 o USING (customer_id)
),
v2 AS (
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year, 2022 AS current_fiscal_year
    FROM okp2 WHERE end_fiscal_year < 2021
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, 2022, 2022 FROM j2 WHERE has_open AND same
    UNION ALL
    SELECT customer_id, previous_performance_category, previous_is_currently_active, start_fiscal_year, end_fiscal_year, 2022
    FROM j2 WHERE has_open AND NOT same
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, 2022, 2022, 2022 FROM j2 WHERE NOT has_open OR NOT same
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, start_fiscal_year, end_fiscal_year, 2022
    FROM o2 WHERE customer_id NOT IN (SELECT customer_id FROM s2)
)
SELECT * FROM v2
