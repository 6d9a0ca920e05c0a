-- One row per delivered transaction, keeping customers who have none.
SELECT * EXCLUDE (pulled_at, record_id, position) FROM {{delivered_transactions}}
