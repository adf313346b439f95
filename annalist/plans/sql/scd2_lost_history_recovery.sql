-- Year by year, the newest vintage's row that starts last; then runs of equal years.
WITH d AS (SELECT * FROM scd_vintages UNION ALL SELECT * FROM scd_archive),
y AS (
    SELECT *, unnest(generate_series(start_fiscal_year, least(end_fiscal_year, current_fiscal_year)))::INTEGER AS y
    FROM d WHERE current_fiscal_year <= 2021
),
best AS (
    SELECT customer_id, y, performance_category AS band, is_currently_active AS flag, current_fiscal_year AS v
    FROM y
    QUALIFY row_number() OVER (PARTITION BY customer_id, y ORDER BY current_fiscal_year DESC, start_fiscal_year DESC,
                               performance_category DESC NULLS LAST, is_currently_active DESC NULLS LAST) = 1
),
runs AS (SELECT *, y - row_number() OVER (PARTITION BY customer_id, band, flag, v ORDER BY y) AS run FROM best)
SELECT customer_id, band AS performance_category, flag AS is_currently_active, min(y) AS start_fiscal_year,
       max(y) AS end_fiscal_year, 2021 AS current_fiscal_year, v AS source_vintage
FROM runs GROUP BY customer_id, band, flag, v, run
