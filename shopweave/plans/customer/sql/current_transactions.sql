-- The newest copy of each transaction, with defaults filled in and its date if that is valid.
SELECT * EXCLUDE (pulled_at, record_id, position)
         REPLACE (coalesce(txn_amount, 0) AS txn_amount,
                  coalesce(txn_status, 'unknown') AS txn_status,
                  nullif(region, '') AS region),
       CASE WHEN strftime(try_strptime(txn_timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
                 = txn_timestamp
            THEN try_cast(left(txn_timestamp, 10) AS DATE) END AS txn_date
FROM {{delivered_transactions}}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, txn_id ORDER BY pulled_at DESC, record_id DESC, position DESC
) = 1
