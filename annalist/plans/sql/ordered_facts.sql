-- Every raw fact ordered by customer (NULL last) and fiscal period.
SELECT * FROM period_facts ORDER BY customer_id ASC NULLS LAST, fiscal_period ASC
