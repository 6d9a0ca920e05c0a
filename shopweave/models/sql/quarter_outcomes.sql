-- What each customer who bought before the cutoff did in the quarter after it.
SELECT customer_id,
       count(*) FILTER (txn_date < '2025-10-01' AND txn_amount > 5000) AS prior_high_value,
       count(*) FILTER (is_ahead AND txn_amount > 5000) > 0 AS bought_high_value,
       count(*) FILTER (is_ahead) = 0 AS churned
FROM (SELECT *, txn_date BETWEEN '2025-10-01' AND '2025-12-31' AS is_ahead
      FROM {{current_transactions}})
GROUP BY customer_id
HAVING min(txn_date) < '2025-10-01'
