-- The engagement records of accepted lines.
WITH items AS (
    SELECT source_id AS line_id, unnest(items) AS item
    FROM {{judged_units}} WHERE source = 'engagement' AND reason IS NULL
)
SELECT line_id, file_name,
       unnest(from_json(item, '{
           "customer_id": "VARCHAR",
           "sessions": [{"session_id": "VARCHAR",
               "device": {"type": "VARCHAR", "os": "VARCHAR", "app_version": "VARCHAR"},
               "duration_sec": "BIGINT", "pages_viewed": ["VARCHAR"], "date": "VARCHAR"}],
           "loyalty": {"tier": "VARCHAR", "points": "BIGINT", "last_updated": "VARCHAR"}}'))
FROM items JOIN engagement_lines USING (line_id)
