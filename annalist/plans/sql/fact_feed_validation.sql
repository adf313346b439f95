-- Raw fact rows failing a check, each with its first failing reason.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, fiscal_period, total_count, measure_1, measure_2,
                                     measure_3, dimension_1, source_system, country_of_origin, registration_year,
                                     registration_round, registration_number, received_at) AS copy
    FROM period_facts
),
d AS (SELECT DISTINCT * FROM period_facts),
k AS (
    SELECT customer_id, fiscal_period, max(received_at) AS latest FROM d GROUP BY customer_id, fiscal_period
),
t AS (
    SELECT d.customer_id, d.fiscal_period, count(*) AS at_latest
    FROM d JOIN k ON d.customer_id IS NOT DISTINCT FROM k.customer_id AND d.fiscal_period = k.fiscal_period
                 AND d.received_at = k.latest
    GROUP BY d.customer_id, d.fiscal_period
),
x AS (
    SELECT r.customer_id, r.fiscal_period, r.received_at,
           CASE WHEN r.customer_id IS NULL THEN 'null_customer'
                WHEN NOT regexp_full_match(r.customer_id, 'C[0-9]{10}') THEN 'bad_customer_id'
                WHEN r.copy > 1 THEN 'repeated_row'
                WHEN r.received_at < k.latest THEN 'superseded'
                WHEN t.at_latest > 1 THEN 'tied'
                WHEN r.fiscal_period NOT BETWEEN 1996 AND 2022 THEN 'out_of_range' END AS reason
    FROM r
    LEFT JOIN k ON r.customer_id IS NOT DISTINCT FROM k.customer_id AND r.fiscal_period = k.fiscal_period
    LEFT JOIN t ON r.customer_id IS NOT DISTINCT FROM t.customer_id AND r.fiscal_period = t.fiscal_period
)
SELECT * FROM x WHERE reason IS NOT NULL
