-- The identified transactions that ended as completed or refunded.
SELECT customer_id, txn_id, txn_status = 'refunded' AS refunded, txn_date
FROM {{current_transactions}}
WHERE txn_id IS NOT NULL AND txn_status IN ('completed', 'refunded')
