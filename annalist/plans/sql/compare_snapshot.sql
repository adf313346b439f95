-- Each stored 2022 snapshot row beside its customer's open rows in vintage 2021.
SELECT s.customer_id, s.performance_category, s.is_currently_active,
       o.performance_category AS previous_performance_category,
       o.is_currently_active AS previous_is_currently_active
FROM customer_snapshots s
LEFT JOIN (SELECT * FROM scd_vintages WHERE current_fiscal_year = 2021 AND end_fiscal_year = 2021) o
  ON o.customer_id = s.customer_id
WHERE s.current_fiscal_year = 2022
