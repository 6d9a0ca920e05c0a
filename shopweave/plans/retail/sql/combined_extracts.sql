-- All source lines as they come back from CSV, which cannot tell empty text from null.
SELECT nullif(invoice, '') AS invoice, nullif(stockcode, '') AS stockcode,
       nullif(description, '') AS description, quantity, nullif(invoicedate, '') AS invoicedate,
       price, nullif(customer_id, '') AS customer_id, nullif(country, '') AS country
FROM retail_extracts
