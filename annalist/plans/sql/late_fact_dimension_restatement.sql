-- Versions of the dimension as of 2022 that facts received on or after 2023-07-01 remove or add.
WITH f AS (
    SELECT 'removed' AS side, * FROM period_facts
    WHERE customer_id IS NOT NULL AND received_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'
    UNION
    SELECT 'added', * FROM period_facts WHERE customer_id IS NOT NULL
),
clean AS (
    SELECT side, customer_id, fiscal_period, any_value(measure_1) AS measure_1
    FROM (SELECT * FROM f QUALIFY received_at = max(received_at) OVER (PARTITION BY side, customer_id, fiscal_period))
    GROUP BY side, customer_id, fiscal_period HAVING count(*) = 1
),
fs AS (SELECT side, customer_id, min(fiscal_period) AS first FROM clean GROUP BY ALL HAVING min(fiscal_period) <= 2022),
spine AS (SELECT side, customer_id, unnest(generate_series(greatest(first, 1996), 2022))::INTEGER AS y FROM fs),
latest AS (
    SELECT s.side, s.customer_id, s.y, max({'y': c.fiscal_period, 'm': c.measure_1}) AS l
    FROM spine s LEFT JOIN clean c
      ON c.side = s.side AND c.customer_id = s.customer_id AND c.fiscal_period BETWEEN 1996 AND s.y
    GROUP BY s.side, s.customer_id, s.y
),
states AS (
    SELECT side, customer_id, y,
           CASE WHEN l.m > 20 THEN 'star' WHEN l.m > 15 THEN 'good' WHEN l.m > 10 THEN 'average' ELSE 'bad' END AS band,
           l.y = y AS active
    FROM latest
),
-- Every year has a row, so the year minus its rank among equal values is the same within a run.
g AS (SELECT *, y - row_number() OVER (PARTITION BY side, customer_id, band, active ORDER BY y) AS run FROM states),
versions AS (
    SELECT side, customer_id, band, active, min(y) AS start_fiscal_year, max(y) AS end_fiscal_year
    FROM g GROUP BY side, customer_id, band, active, run
)
SELECT customer_id, band AS performance_category, active AS is_currently_active, start_fiscal_year, end_fiscal_year,
       any_value(side) AS change
FROM versions GROUP BY customer_id, band, active, start_fiscal_year, end_fiscal_year HAVING count(*) = 1
