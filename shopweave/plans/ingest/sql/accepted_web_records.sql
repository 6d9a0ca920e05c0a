-- The web records of accepted units, numbered within their payload.
WITH items AS (
    SELECT source_id AS payload_id, unit_no, generate_subscripts(items, 1) AS place,
           unnest(items) AS item
    FROM {{judged_units}} WHERE source = 'web' AND reason IS NULL
)
SELECT payload_id, pulled_at,
       row_number() OVER (PARTITION BY payload_id ORDER BY unit_no, place)::INT AS record_no,
       unnest(from_json(item, '{
           "customer_id": "VARCHAR", "name": "VARCHAR", "region": "VARCHAR",
           "signup_date": "VARCHAR",
           "contact": {"email": "VARCHAR", "phone": "VARCHAR", "address": {
               "city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR", "zip": "VARCHAR"}},
           "transactions": [{"txn_id": "VARCHAR", "amount": "DOUBLE", "currency": "VARCHAR",
               "category": "VARCHAR", "timestamp": "VARCHAR", "status": "VARCHAR"}],
           "preferences": {"newsletter": "BOOLEAN", "channels": ["VARCHAR"]}}'))
FROM items JOIN web_payloads USING (payload_id)
