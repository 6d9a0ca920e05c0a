-- Each earlier product's units in the four forecast weeks, and in the last week before them.
SELECT product_id, week_start,
       sum(if(date_trunc('week', invoice_date) = week_start, quantity, 0))::BIGINT AS actual_units,
       sum(if(date_trunc('week', invoice_date) = '2025-11-24', quantity, 0)) AS last_week
FROM {{dated_purchases}}, (SELECT DATE '2025-12-01' + 7 * range::INT AS week_start FROM range(4))
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING min(invoice_date) < '2025-12-01'
