-- The places for a value at each nested path, and how many of them are null or empty.
WITH RECURSIVE places(source, path, value) AS (
    SELECT 'web', '', to_json(web_customers) FROM web_customers
    UNION ALL
    SELECT 'engagement', '', to_json(engagement_logs) FROM engagement_logs
    UNION ALL
    SELECT source, ltrim(path || coalesce('.' || field, '[]'), '.'), member
    FROM (
        SELECT source, path, unnest(json_keys(value)) AS field,
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS member
        FROM places
    )
)
SELECT source, path, data_type, count(places.path) AS slots,
       count(places.path) FILTER (coalesce(value::VARCHAR, 'null') = 'null') AS null_count,
       count(*) FILTER (value::VARCHAR IN ('""', '[]')) AS empty_count
FROM {{declared_paths}} LEFT JOIN places USING (source, path)
GROUP BY ALL
