-- Each customer's earliest fiscal period over the cleaned fact feed.
WITH f AS (SELECT * FROM period_facts WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM f),
m AS (SELECT customer_id, fiscal_period, max(received_at) AS mr FROM d GROUP BY customer_id, fiscal_period),
top AS (SELECT d.* FROM d JOIN m USING (customer_id, fiscal_period) WHERE d.received_at = m.mr),
clean AS (SELECT * FROM top QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1)
SELECT customer_id, min(fiscal_period)::INTEGER AS first_fiscal_period FROM clean GROUP BY customer_id
