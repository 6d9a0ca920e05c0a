-- The transactions of the accepted web records, by the landing that brought them.
SELECT CASE WHEN pulled_at < DATE '2026-01-16' THEN 1 ELSE 2 END AS landing,
       customer_id, name, region, signup_date, contact.email AS email, contact.phone AS phone,
       unnest(contact.address), preferences.newsletter AS newsletter,
       len(preferences.channels)::INT AS channel_count, txn_no::INT AS txn_no,
       txn.txn_id AS txn_id, txn.amount AS txn_amount, txn.currency AS txn_currency,
       txn.category AS txn_category, txn.status AS txn_status, txn.timestamp AS txn_timestamp
FROM (
    SELECT *, unnest([NULL]) AS at_least_one_row, unnest(transactions) AS txn,
           generate_subscripts(transactions, 1) AS txn_no
    FROM {{accepted_web_records}}
)
