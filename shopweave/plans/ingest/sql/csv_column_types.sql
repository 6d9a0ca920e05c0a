-- The narrowest type of each CSV column, per file and over all files.
WITH cells AS (
    SELECT file_name, unnest(fields) AS text,
           unnest(['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price',
                   'Customer ID', 'Country']) AS column_name
    FROM {{csv_fields}} WHERE fields IS NOT NULL
), typed AS (
    SELECT file_name, column_name, count(text) AS filled_values,
           count(*) - count(text) AS empty_values,
           CASE count(text)
               WHEN 0 THEN 'string'
               WHEN count(try_cast(text AS INT)) FILTER (regexp_full_match(text, '-?\d+'))
                   THEN 'int'
               WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?\d+'))
                   THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
               WHEN count(*) FILTER (
                   strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = text
               ) THEN 'timestamp'
               ELSE 'string' END AS inferred_type
    FROM cells GROUP BY GROUPING SETS ((file_name, column_name), (column_name))
)
SELECT one.file_name, column_name, one.inferred_type, overall.inferred_type AS overall_type,
       one.filled_values, one.empty_values
FROM typed AS one JOIN typed AS overall USING (column_name)
WHERE one.file_name IS NOT NULL AND overall.file_name IS NULL
