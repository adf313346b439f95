-- Keys of the raw fact feed held by several rows or with a NULL customer.
SELECT customer_id, fiscal_period, count(*) AS rows
FROM period_facts
GROUP BY customer_id, fiscal_period
HAVING count(*) > 1 OR customer_id IS NULL
