-- One flat row per accepted web record.
SELECT payload_id, record_no, customer_id, name, region, signup_date,
       contact.email AS email, contact.phone AS phone,
       contact.address.city AS city, contact.address.state AS state,
       contact.address.country AS country, contact.address.zip AS zip,
       preferences.newsletter AS newsletter, len(preferences.channels)::INT AS channel_count,
       len(transactions)::INT AS txn_count,
       list_max(list_transform(transactions, lambda txn: txn.amount)) AS max_amount
FROM {{accepted_web_records}}
