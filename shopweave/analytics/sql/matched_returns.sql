-- Each returned line with the latest earlier sale of that product to that customer.
WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM {{clean_lines}})
SELECT back.invoice_id AS return_invoice_id, back.customer_id, back.product_id,
       back.invoice_date AS return_date, -back.quantity::BIGINT AS returned_units,
       sale.invoice_id AS sale_invoice_id, sale.invoice_date AS sale_date,
       sale.quantity AS sold_units, sale.unit_price AS sale_price
FROM (FROM lines WHERE quantity < 0) AS back
LEFT JOIN (FROM lines WHERE quantity > 0 AND customer_id <> 'UNKNOWN') AS sale
  ON back.customer_id = sale.customer_id AND back.product_id = sale.product_id
 AND sale.invoice_date <= back.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY back.line
    ORDER BY sale.invoice_date DESC, sale.invoice_id DESC NULLS LAST, sale.quantity DESC,
             sale.unit_price DESC
) = 1
