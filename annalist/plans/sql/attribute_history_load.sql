-- Runs of years in which all six descriptive values, each carried forward on its own, stay equal.
WITH d AS (SELECT DISTINCT * FROM period_facts WHERE customer_id IS NOT NULL),
m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM d GROUP BY customer_id, fiscal_period),
top AS (SELECT d.* FROM d JOIN m USING (customer_id, fiscal_period) WHERE d.received_at = m.mr),
clean AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1),
fs AS (SELECT customer_id, min(fiscal_period) AS f FROM clean GROUP BY customer_id HAVING min(fiscal_period) <= 2022),
spine AS (SELECT customer_id, unnest(generate_series(greatest(f, 1996), 2022))::INTEGER AS y FROM fs),
v AS (
    SELECT s.customer_id, s.y,
           arg_max(c.dimension_1, c.fiscal_period) AS dimension_1,
           arg_max(c.source_system, c.fiscal_period) AS source_system,
           arg_max(c.country_of_origin, c.fiscal_period) AS country_of_origin,
           arg_max(c.registration_year, c.fiscal_period) AS registration_year,
           arg_max(c.registration_round, c.fiscal_period) AS registration_round,
           arg_max(c.registration_number, c.fiscal_period) AS registration_number
    FROM spine s JOIN clean c ON c.customer_id = s.customer_id AND c.fiscal_period <= s.y
    GROUP BY s.customer_id, s.y
),
-- Within a run of equal values, the year minus its rank among those equal values stays the same.
g AS (
    SELECT *, y - row_number() OVER (
        PARTITION BY customer_id, dimension_1, source_system, country_of_origin, registration_year, registration_round,
                     registration_number ORDER BY y) AS run
    FROM v
)
SELECT customer_id, dimension_1, source_system, country_of_origin, registration_year, registration_round,
       registration_number, min(y) AS start_fiscal_year, max(y) AS end_fiscal_year, 2022 AS current_fiscal_year
FROM g
GROUP BY customer_id, dimension_1, source_system, country_of_origin, registration_year, registration_round,
         registration_number, run
