-- (customer, start, vintage) values held by several stored dimension rows.
WITH g AS (SELECT *, count(*) AS n FROM scd_vintages GROUP BY ALL)
SELECT customer_id, start_fiscal_year, current_fiscal_year, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM g GROUP BY customer_id, start_fiscal_year, current_fiscal_year HAVING sum(n) > 1
