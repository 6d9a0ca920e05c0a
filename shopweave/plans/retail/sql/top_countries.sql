-- The ten countries with the most clean lines.
SELECT country, count(*) AS transaction_count
FROM {{clean_lines}}
GROUP BY ALL ORDER BY transaction_count DESC, country NULLS LAST LIMIT 10
