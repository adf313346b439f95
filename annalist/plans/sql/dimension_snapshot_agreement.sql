-- Per year, agreement of stored dimension vintage 2021 with the stored snapshots up to 2021.
WITH d AS (
    SELECT DISTINCT customer_id AS k, unnest(generate_series(start_fiscal_year, end_fiscal_year))::INTEGER AS y,
           performance_category AS b, is_currently_active AS a
    FROM scd_vintages WHERE current_fiscal_year = 2021 AND start_fiscal_year <= end_fiscal_year
),
s AS (
    SELECT DISTINCT customer_id AS k, current_fiscal_year AS y, performance_category AS b, is_currently_active AS a
    FROM customer_snapshots WHERE current_fiscal_year <= 2021
),
j AS (
    SELECT coalesce(d.y, s.y) AS y, d.k IS NOT NULL AS has_d, s.k IS NOT NULL AS has_s,
           d.b IS NOT DISTINCT FROM s.b AND d.a IS NOT DISTINCT FROM s.a AS same
    FROM d FULL OUTER JOIN s ON d.k = s.k AND d.y = s.y
)
SELECT y AS fiscal_year,
       count(*) FILTER (WHERE has_d AND has_s AND same) AS agree,
       count(*) FILTER (WHERE has_d AND has_s AND NOT same) AS disagree,
       count(*) FILTER (WHERE NOT has_d) AS snapshot_only,
       count(*) FILTER (WHERE NOT has_s) AS dimension_only
FROM j GROUP BY y
