-- Stored 2022 snapshot rows' band and activity flag, as stored.
SELECT customer_id, performance_category, is_currently_active FROM customer_snapshots WHERE current_fiscal_year = 2022
