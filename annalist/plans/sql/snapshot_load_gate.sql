-- Counts behind the snapshot load gate; nothing is written when either check fails.
WITH k AS (
    SELECT count(*) AS repeated_keys FROM (
        SELECT customer_id, current_fiscal_year FROM customer_snapshots
        GROUP BY customer_id, current_fiscal_year HAVING count(*) > 1
    )
),
b AS (
    SELECT count(*) AS band_violations FROM customer_snapshots
    WHERE performance_category IS NOT NULL AND performance_category NOT IN (SELECT band FROM performance_bands)
)
SELECT (SELECT count(*) FROM customer_snapshots) AS rows, k.repeated_keys, b.band_violations,
       k.repeated_keys = 0 AND b.band_violations = 0 AS written
FROM k, b
