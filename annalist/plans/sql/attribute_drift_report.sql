-- Customers whose descriptive columns take several distinct non-NULL values across raw facts.
WITH long AS (
    UNPIVOT (SELECT customer_id, dimension_1, source_system, country_of_origin, registration_year,
                    registration_round, registration_number FROM period_facts WHERE customer_id IS NOT NULL)
    ON dimension_1, source_system, country_of_origin, registration_year, registration_round, registration_number
    INTO NAME attribute VALUE value
)
SELECT customer_id, attribute, count(DISTINCT value) AS distinct_values, max(value) AS greatest_value
FROM long WHERE value IS NOT NULL
GROUP BY customer_id, attribute HAVING count(DISTINCT value) > 1
