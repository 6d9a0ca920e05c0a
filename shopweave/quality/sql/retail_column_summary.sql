-- Every retail column before and after cleaning: its type, nulls, distinct values and range.
WITH cells AS (
    SELECT 'raw' AS stage, unnest(range(1, 9)) AS column_no,
           unnest(['invoice', 'stockcode', 'description', 'quantity', 'invoicedate', 'price',
                   'customer_id', 'country']) AS column_name,
           unnest([invoice, stockcode, description, quantity::VARCHAR, invoicedate,
                   (price + 0.0)::VARCHAR, customer_id, country]) AS text
    FROM retail_extracts
    UNION ALL
    SELECT 'clean', unnest(range(1, 10)),
           unnest(['invoice_id', 'product_id', 'product_name', 'quantity', 'invoice_date',
                   'unit_price', 'customer_id', 'total_amount', 'country']),
           unnest([invoice_id, product_id, product_name, quantity::VARCHAR, invoice_date::VARCHAR,
                   (unit_price + 0.0)::VARCHAR, customer_id, (total_amount + 0.0)::VARCHAR,
                   country])
    FROM {{clean_lines}}
), typed AS (
    SELECT *, CASE WHEN column_name = 'quantity' THEN 'int'
                   WHEN column_name IN ('price', 'unit_price', 'total_amount') THEN 'double'
                   WHEN column_name = 'invoice_date' THEN 'timestamp'
                   ELSE 'string' END AS data_type,
           CASE WHEN data_type IN ('int', 'double') THEN text::DOUBLE END AS number,
           CASE WHEN data_type = 'timestamp' THEN text::TIMESTAMP END AS moment
    FROM cells
)
SELECT stage, column_name, column_no::INT AS column_no, data_type, count(*) AS row_count,
       count(*) - count(text) AS null_count, count(*) FILTER (text = '') AS empty_count,
       count(DISTINCT text) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       min(moment) AS min_time, max(moment) AS max_time
FROM typed GROUP BY ALL
