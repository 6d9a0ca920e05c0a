-- The curated rows with their place in their customer's pages of a thousand transactions.
SELECT customer_id, (place // 1000 + 1)::INT AS page_no, (place % 1000 + 1)::INT AS txn_no,
       * EXCLUDE (customer_id, place)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY txn_timestamp NULLS FIRST, txn_id NULLS FIRST
    ) - 1 AS place
    FROM {{curated_rows}}
)
