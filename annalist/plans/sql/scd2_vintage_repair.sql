-- Vintage 2021 with the runs of faulty customers rebuilt from their snapshots' histories.
WITH d AS (SELECT DISTINCT * FROM scd_vintages WHERE current_fiscal_year = 2021),
faulty AS (
    SELECT customer_id FROM d
    WHERE performance_category NOT IN ('star', 'good', 'average', 'bad')
       OR end_fiscal_year < start_fiscal_year OR end_fiscal_year > 2021
    UNION
    SELECT customer_id FROM d GROUP BY customer_id, start_fiscal_year HAVING count(*) > 1
    UNION
    SELECT a.customer_id FROM d a JOIN d b
      ON a.customer_id = b.customer_id AND a.start_fiscal_year < b.start_fiscal_year
     AND a.end_fiscal_year >= b.start_fiscal_year
),
e AS (
    SELECT customer_id, current_fiscal_year AS y,
           CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l
    FROM customer_snapshots WHERE current_fiscal_year <= 2021 AND customer_id IN (SELECT customer_id FROM faulty)
),
s AS (
    SELECT DISTINCT customer_id, y,
           CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good'
                WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS band,
           l.fiscal_year = y AS active
    FROM e
),
settled AS (
    SELECT * FROM s
    WHERE customer_id NOT IN (SELECT customer_id FROM s GROUP BY customer_id, y HAVING count(*) > 1)
),
-- A missing year does not end a run, so ranks are compared, not years.
g AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY y)
              - row_number() OVER (PARTITION BY customer_id, band, active ORDER BY y) AS run
    FROM settled
)
SELECT *, false AS repaired FROM d WHERE customer_id NOT IN (SELECT customer_id FROM faulty)
UNION ALL
SELECT customer_id, band, active, min(y), max(y), 2021, true FROM g GROUP BY customer_id, band, active, run
