-- The curated rows with their position in key order.
SELECT row_number() OVER (ORDER BY customer_id, txn_id NULLS FIRST) AS row_no, *
FROM {{curated_rows}}
