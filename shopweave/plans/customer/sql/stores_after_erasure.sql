-- The rows of the four customer stores over all deliveries, less those of erased customers.
WITH erased AS (
    SELECT DISTINCT translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS id
    FROM erasure_requests WHERE id <> ''
), stores AS (
    SELECT 'curated' AS store, * FROM {{curated_rows}}
    UNION ALL BY NAME SELECT 'web_stage' AS store, * FROM {{flat_transactions}}
    UNION ALL BY NAME SELECT 'engagement_stage' AS store, * FROM {{loyalty_state_rollup}}
    UNION ALL BY NAME SELECT 'quarantine' AS store, * FROM {{json_rejects}}
), folded AS (
    SELECT *, translate(coalesce(raw_text, trim(customer_id, ' ')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') AS text
    FROM stores
)
SELECT store, customer_id, email, region, txn_id, txn_amount, loyalty_tier, total_sessions,
       engagement_score, source, source_id, unit_no, raw_text
FROM folded ANTI JOIN erased
    ON CASE WHEN store = 'quarantine' AND contains(text, id)
            THEN regexp_matches(text, '(^|[^a-z0-9])' || regexp_escape(id) || '($|[^a-z0-9])')
            ELSE text = id END
