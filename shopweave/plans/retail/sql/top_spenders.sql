-- The ten known customers with the highest net spending.
SELECT customer_id, sum(total_amount::DECIMAL(28, 2))::DOUBLE AS total_spending
FROM {{clean_lines}}
WHERE customer_id <> 'UNKNOWN'
GROUP BY ALL ORDER BY total_spending DESC, customer_id LIMIT 10
