-- Every delivered transaction with its place in the order of delivery; position is null for the
-- single row of a record without transactions.
SELECT customer_id, name, region, signup_date,
       contact.email AS email, contact.address.city AS city, contact.address.country AS country,
       txn.txn_id AS txn_id, txn.amount AS txn_amount, txn.currency AS txn_currency,
       txn.category AS txn_category, txn.status AS txn_status, txn.timestamp AS txn_timestamp,
       preferences.newsletter AS newsletter_opt_in, pulled_at, record_id, position
FROM (
    SELECT *, transactions[position] AS txn
    FROM (
        SELECT *, unnest(if(len(transactions) > 0, range(1, len(transactions) + 1), [NULL]))
                      AS position
        FROM web_customers
    )
)
