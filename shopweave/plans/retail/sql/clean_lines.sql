-- The retail table: distinct source lines that pass the rules, repaired and priced.
SELECT invoice AS invoice_id, stockcode AS product_id, description AS product_name, quantity,
       CASE WHEN strftime(try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 = invoicedate
            THEN try_cast(invoicedate AS TIMESTAMP) END AS invoice_date,
       price AS unit_price,
       CASE WHEN coalesce(customer_id, '') = '' THEN 'UNKNOWN'
            WHEN regexp_full_match(customer_id, '\d+\.0') THEN customer_id[:-3]
            ELSE customer_id END AS customer_id,
       round(quantity * price::VARCHAR::DECIMAL(27, 12), 2)::DOUBLE AS total_amount,
       nullif(country, '') AS country
FROM (
    SELECT DISTINCT invoice, stockcode, description, quantity, invoicedate, price,
                    customer_id, country
    FROM retail_extracts
)
WHERE quantity <> 0 AND price >= 0
