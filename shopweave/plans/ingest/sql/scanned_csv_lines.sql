-- Each CSV record line as typed columns, or as broken text.
WITH checked AS (
    SELECT file_name, line_text,
           CASE WHEN (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?\d+')
                                           AND try_cast(fields[4] AS INT) IS NOT NULL)
                 AND (fields[6] IS NULL
                      OR regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN fields END AS sound
    FROM {{csv_fields}}
)
SELECT file_name, sound[1] AS invoice_id, sound[2] AS product_id, sound[3] AS product_name,
       sound[4]::INT AS quantity, sound[5] AS invoice_date, sound[6]::DOUBLE AS unit_price,
       sound[7] AS customer_id, sound[8] AS country,
       if(sound IS NULL, line_text, NULL) AS broken_text
FROM checked
