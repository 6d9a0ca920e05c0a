-- Transactions and sessions by the days from their date to their first delivery.
WITH events AS (
    SELECT 'web' AS source, min(pulled_at)::DATE - day AS days_late
    FROM (
        SELECT *, try_strptime(txn_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS instant, instant::DATE AS day
        FROM {{delivered_transactions}}
    )
    WHERE customer_id IS NOT NULL AND txn_id IS NOT NULL
      AND strftime(instant, '%Y-%m-%dT%H:%M:%SZ') = txn_timestamp
    GROUP BY customer_id, txn_id, day
    UNION ALL
    SELECT 'engagement', min(landed_at)::DATE - day
    FROM {{delivered_sessions}}
    WHERE customer_id IS NOT NULL AND session_id IS NOT NULL AND day IS NOT NULL
    GROUP BY customer_id, session_id, day
)
SELECT source, days_late::INT AS days_late, count(*) AS events,
       sum(count(*)) OVER (PARTITION BY source ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY source) AS share_arrived
FROM events
GROUP BY source, days_late
