-- The transaction keys that were delivered more than once.
SELECT customer_id, txn_id, count(*) AS copies,
       count(DISTINCT (txn_amount, txn_currency, txn_category, txn_timestamp, txn_status))
           AS versions,
       min(txn_amount) AS min_amount, max(txn_amount) AS max_amount,
       first(txn_status ORDER BY pulled_at, record_id, position) AS first_status,
       last(txn_status ORDER BY pulled_at, record_id, position) AS last_status
FROM {{delivered_transactions}}
WHERE customer_id IS NOT NULL AND position IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
