-- Stored snapshot rows whose band, recency or flag disagree with their own history.
WITH e AS (
    SELECT *, CASE WHEN len(fiscal_data) > 0 THEN fiscal_data[len(fiscal_data)] END AS l FROM customer_snapshots
),
x AS (
    SELECT customer_id, current_fiscal_year,
           performance_category AS stored_band,
           CASE WHEN l.measure_1 > 20 THEN 'star' WHEN l.measure_1 > 15 THEN 'good'
                WHEN l.measure_1 > 10 THEN 'average' ELSE 'bad' END AS expected_band,
           years_since_last_activity AS stored_years_since,
           (current_fiscal_year - l.fiscal_year)::INTEGER AS expected_years_since,
           is_currently_active AS stored_active,
           l.fiscal_year = current_fiscal_year AS expected_active
    FROM e
)
SELECT * FROM x
WHERE stored_band IS DISTINCT FROM expected_band
   OR stored_years_since IS DISTINCT FROM expected_years_since
   OR stored_active IS DISTINCT FROM expected_active
