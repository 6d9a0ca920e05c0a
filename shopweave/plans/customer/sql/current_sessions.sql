-- The newest copy of each session that has a customer and an id.
SELECT * FROM {{delivered_sessions}}
WHERE customer_id IS NOT NULL AND session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, session_id ORDER BY landed_at DESC, record_id DESC, position DESC
) = 1
