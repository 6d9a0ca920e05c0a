-- The flat transactions of all accepted web records, with their payload.
WITH web_customers AS (SELECT *, payload_id AS record_id FROM {{accepted_web_records}})
SELECT record_id AS payload_id, * EXCLUDE (pulled_at, record_id, position)
FROM {{delivered_transactions}}
