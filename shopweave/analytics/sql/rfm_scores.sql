-- Recency, frequency and spending of each buying customer, each scored from 1 to 5.
WITH customers AS (
    SELECT customer_id, max(invoice_date::DATE) FILTER (quantity > 0) AS last_purchase,
           count(DISTINCT invoice_id) FILTER (quantity > 0) AS frequency,
           sum(total_amount::DECIMAL(28, 2))::DOUBLE AS monetary
    FROM {{clean_lines}} WHERE invoice_date IS NOT NULL AND customer_id <> 'UNKNOWN'
    GROUP BY ALL HAVING last_purchase IS NOT NULL
)
SELECT customer_id, (max(last_purchase) OVER () - last_purchase)::INT AS recency_days,
       frequency, monetary,
       (5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () + 1)::INT AS r_score,
       (5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () + 1)::INT AS f_score,
       (5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () + 1)::INT AS m_score
FROM customers
