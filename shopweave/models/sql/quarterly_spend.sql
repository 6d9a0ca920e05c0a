-- Each earlier buyer's spending in the quarters before and after the cutoff.
SELECT customer_id, sum(if(quarter = '2025-07-01', amount, 0))::DOUBLE AS previous_spend,
       sum(if(quarter = '2025-10-01', amount, 0))::DOUBLE AS actual_spend
FROM (SELECT customer_id, date_trunc('quarter', invoice_date) AS quarter,
             total_amount::DECIMAL(28, 2) AS amount
      FROM {{dated_purchases}})
WHERE customer_id <> 'UNKNOWN'
GROUP BY ALL
HAVING min(quarter) < '2025-10-01'
