-- Failed calls and rejected units.
SELECT source, source_id, unit_no, reason, raw_text FROM {{judged_units}} WHERE reason IS NOT NULL
UNION ALL
SELECT 'web', payload_id, 1, 'http_error', body
FROM web_payloads WHERE http_status IS DISTINCT FROM 200
