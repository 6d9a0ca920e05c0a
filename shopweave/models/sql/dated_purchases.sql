-- The clean retail lines that have a date and are not returns.
SELECT * FROM {{clean_lines}} WHERE quantity > 0 AND invoice_date IS NOT NULL
