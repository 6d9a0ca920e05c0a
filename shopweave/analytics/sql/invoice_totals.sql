-- One header per invoice and customer.
SELECT invoice_id, customer_id, min(invoice_date) AS invoice_date, min(country) AS country,
       count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS units, sum(total_amount::DECIMAL(28, 2))::DOUBLE AS invoice_total,
       CASE WHEN bool_and(quantity > 0) THEN 'sale' WHEN bool_and(quantity < 0) THEN 'return'
            ELSE 'mixed' END AS kind
FROM {{clean_lines}} WHERE invoice_id IS NOT NULL GROUP BY ALL
