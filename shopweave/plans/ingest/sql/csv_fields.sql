-- Each CSV record line with its fields as text, or null unless there are exactly eight.
SELECT file_name, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}')
       THEN list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
           lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
       ) END AS fields
FROM retail_csv_lines
WHERE line_text NOT IN
      ('', 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country')
