-- The distinct products bought on each invoice.
SELECT DISTINCT invoice_id, product_id FROM {{clean_lines}}
WHERE quantity > 0 AND invoice_id IS NOT NULL AND product_id IS NOT NULL
