-- Per starting band and years: customers at risk, ended, censored, and the Kaplan-Meier estimate.
WITH e AS (SELECT customer_id, unnest(fiscal_data) AS e FROM customer_snapshots),
a AS (SELECT customer_id, e.fiscal_year AS y, max(e.measure_1) AS m FROM e WHERE e.fiscal_year <= 2022 GROUP BY ALL),
f AS (SELECT customer_id, min(y) AS f, arg_min(coalesce(m, -1000000), y) AS m FROM a GROUP BY customer_id),
stay AS (
    SELECT f.customer_id, f.m, (SELECT min(g) FROM generate_series(f.f, 2023) AS s(g)
                                WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.customer_id = f.customer_id AND a.y = g)) - f.f AS n,
           f.f AS f
    FROM f
),
b AS (
    SELECT CASE WHEN m > 20 THEN 'star' WHEN m > 15 THEN 'good' WHEN m > 10 THEN 'average' ELSE 'bad' END AS start_band,
           n, f + n > 2022 AS censored
    FROM stay
),
spine AS (SELECT start_band, unnest(generate_series(1, max(n)))::INTEGER AS years FROM b GROUP BY start_band),
t AS (
    SELECT s.start_band, s.years, count(*) AS at_risk, count(*) FILTER (n = years AND NOT censored) AS ended,
           count(*) FILTER (n = years AND censored) AS censored
    FROM spine s JOIN b ON b.start_band = s.start_band AND b.n >= s.years
    GROUP BY s.start_band, s.years
)
SELECT start_band, years, at_risk, ended, censored,
       product(1 - ended / at_risk) OVER (PARTITION BY start_band ORDER BY years) AS survival
FROM t
