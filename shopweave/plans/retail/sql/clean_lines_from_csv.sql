-- The retail table made from the sound CSV lines.
WITH retail_extracts AS (
    SELECT invoice_id AS invoice, product_id AS stockcode, product_name AS description, quantity,
           invoice_date AS invoicedate, unit_price AS price, customer_id, country
    FROM {{scanned_csv_lines}} WHERE broken_text IS NULL
)
SELECT * FROM {{clean_lines}}
