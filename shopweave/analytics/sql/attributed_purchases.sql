-- Each dated transaction with its customer's latest session and earlier engagement.
SELECT purchases.customer_id, txn_id, txn_date,
       first(session_id ORDER BY day DESC, session_id DESC) AS session_id,
       first(device_type ORDER BY day DESC, session_id DESC) AS device_type,
       (txn_date - max(day))::INT AS days_since_session,
       count(*) FILTER (day < txn_date) AS prior_sessions,
       coalesce(sum(session_duration_sec) FILTER (day < txn_date), 0)::BIGINT
           AS prior_engagement_sec
FROM {{current_transactions}} AS purchases
LEFT JOIN {{current_sessions}} AS sessions
  ON purchases.customer_id = sessions.customer_id AND day <= txn_date
WHERE txn_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY purchases.customer_id, txn_id, txn_date
