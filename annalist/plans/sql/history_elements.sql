-- Stored snapshot histories flattened to one row per element, with its 1-based position.
SELECT customer_id, current_fiscal_year, u.position::INTEGER AS position,
       u.e.fiscal_year AS fiscal_year, u.e.total_count AS total_count, u.e.measure_1 AS measure_1,
       u.e.measure_2 AS measure_2, u.e.measure_3 AS measure_3
FROM customer_snapshots,
     LATERAL (SELECT unnest(fiscal_data) AS e, generate_subscripts(fiscal_data, 1) AS position) u
