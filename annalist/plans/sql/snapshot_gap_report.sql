-- Years missing from each customer's snapshots between its first row and 2022.
WITH f AS (SELECT customer_id, min(current_fiscal_year) AS first FROM customer_snapshots GROUP BY customer_id),
y AS (SELECT customer_id, unnest(generate_series(first + 1, 2022))::INTEGER AS missing_fiscal_year FROM f WHERE first < 2022)
SELECT y.customer_id, y.missing_fiscal_year FROM y
WHERE NOT EXISTS (SELECT 1 FROM customer_snapshots s
                  WHERE s.customer_id = y.customer_id AND s.current_fiscal_year = y.missing_fiscal_year)
