-- Snapshot keys held by several rows, with row and distinct-row counts.
WITH g AS (SELECT *, count(*) AS n FROM customer_snapshots GROUP BY ALL)
SELECT customer_id, current_fiscal_year, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM g GROUP BY customer_id, current_fiscal_year HAVING sum(n) > 1
