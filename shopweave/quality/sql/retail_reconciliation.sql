-- What becomes of every retail row.
WITH judged AS (
    SELECT CASE WHEN quantity IS NULL THEN 'null_quantity' WHEN price IS NULL THEN 'null_price'
                WHEN quantity = 0 THEN 'zero_quantity' WHEN price < 0 THEN 'negative_price'
                ELSE 'clean' END AS verdict
    FROM (SELECT DISTINCT * EXCLUDE (extract_name) FROM retail_extracts)
), clean AS {{clean_lines}}
SELECT 'read' AS measure, count(*) AS row_count FROM retail_extracts
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM retail_extracts) - count(*) FROM judged
UNION ALL SELECT name, count(verdict)
    FROM unnest(['null_quantity', 'null_price', 'zero_quantity', 'negative_price', 'clean'])
        AS names(name)
    LEFT JOIN judged ON verdict = name GROUP BY name
UNION ALL SELECT 'unknown_customer', count(*) FROM clean WHERE customer_id = 'UNKNOWN'
UNION ALL SELECT 'no_date', count(*) FROM clean WHERE invoice_date IS NULL
UNION ALL SELECT 'no_country', count(*) FROM clean WHERE country IS NULL
