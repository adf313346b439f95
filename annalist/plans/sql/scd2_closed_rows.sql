-- Rows of stored vintage 2021 that ended before 2021, as stored.
SELECT * FROM scd_vintages WHERE current_fiscal_year = 2021 AND end_fiscal_year < 2021
