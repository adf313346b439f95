-- Per fiscal year and years after it, the activities that had arrived by the end of that later year.
WITH a AS (
    SELECT DISTINCT ON (activity_id) year(activity_ts)::INTEGER AS fiscal_year, year(received_at)::INTEGER AS arrived, amount
    FROM activity_records
),
spine AS (
    SELECT fiscal_year, count(*) AS total,
           unnest(generate_series(0, greatest((SELECT max(arrived) FROM a) - fiscal_year, 0)))::INTEGER AS years_after
    FROM a GROUP BY fiscal_year
)
SELECT fiscal_year, years_after, count(arrived) AS activities, sum(amount)::DECIMAL(28,2) AS amount,
       count(arrived) / any_value(total) AS arrived_share
FROM spine LEFT JOIN a USING (fiscal_year)
WHERE arrived <= fiscal_year + years_after
GROUP BY fiscal_year, years_after
UNION ALL
SELECT fiscal_year, years_after, 0, NULL, 0
FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.fiscal_year = s.fiscal_year AND arrived <= s.fiscal_year + years_after)
