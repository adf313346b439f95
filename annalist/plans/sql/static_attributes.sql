-- Per customer, the greatest non-NULL value of each descriptive column over all cleaned facts.
WITH f AS (SELECT * FROM period_facts WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM f),
m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM d GROUP BY customer_id, fiscal_period),
top AS (SELECT d.* FROM d JOIN m USING (customer_id, fiscal_period) WHERE d.received_at = m.mr),
clean AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1)
SELECT customer_id, max(dimension_1) AS dimension_1, max(source_system) AS source_system,
       max(country_of_origin) AS country_of_origin, max(registration_year) AS registration_year,
       max(registration_round) AS registration_round, max(registration_number) AS registration_number
FROM clean GROUP BY customer_id
