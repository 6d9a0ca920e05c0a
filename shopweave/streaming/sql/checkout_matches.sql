-- The transactions made on a day on which their customer also checked out.
SELECT DISTINCT purchases.customer_id, txn_id, day AS txn_date
FROM {{delivered_transactions}} AS purchases JOIN {{delivered_sessions}} AS sessions
  ON purchases.customer_id = sessions.customer_id AND left(txn_timestamp, 10) = day::VARCHAR
WHERE txn_id IS NOT NULL AND list_contains(pages, 'checkout')
  AND strftime(try_strptime(txn_timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
      = txn_timestamp
