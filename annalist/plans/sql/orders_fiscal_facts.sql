-- Stand-in yearly customer facts derived from the order tables.
WITH j AS (
    SELECT c.c_name AS customer_id, year(o.o_orderdate)::INTEGER AS fiscal_period,
           o.o_totalprice::DECIMAL(18,2) AS price, c.c_mktsegment, o.o_orderpriority, n.n_name,
           o.o_orderstatus, o.o_orderkey
    FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
),
y AS (
    SELECT customer_id, fiscal_period, count(*)::INTEGER AS total_count,
           (sum(price) * 0.00003)::DECIMAL(20,7) AS measure_1, max(price)::DECIMAL(20,7) AS measure_2,
           min(price)::DECIMAL(20,7) AS measure_3, max(c_mktsegment) AS dimension_1,
           max(o_orderpriority) AS source_system, max(n_name) AS country_of_origin,
           max(o_orderstatus) AS registration_round, min(o_orderkey)::VARCHAR AS registration_number
    FROM j GROUP BY customer_id, fiscal_period
)
SELECT customer_id, fiscal_period, total_count, measure_1, measure_2, measure_3, dimension_1, source_system,
       country_of_origin, (min(fiscal_period) OVER (PARTITION BY customer_id))::VARCHAR AS registration_year,
       registration_round, registration_number
FROM y
