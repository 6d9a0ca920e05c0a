-- One row per delivered session, keeping records that have none.
SELECT * EXCLUDE (pages, landed_at, record_id, position, day) FROM {{delivered_sessions}}
