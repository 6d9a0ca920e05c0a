-- The units of successful calls and engagement lines; items lists the values of a valid one.
WITH bodies AS (
    SELECT payload_id,
           if(regexp_matches(body, '^\s*\['), [body], list_filter(
               regexp_split_to_array(body, '\r?\n'), lambda line: regexp_matches(line, '\S')
           )) AS units
    FROM web_payloads WHERE http_status = 200
), units AS (
    SELECT 'web' AS source, payload_id AS source_id,
           generate_subscripts(units, 1)::INT AS unit_no, unnest(units) AS raw_text
    FROM bodies
    UNION ALL
    SELECT 'engagement', line_id, 1, line_text
    FROM engagement_lines WHERE regexp_matches(line_text, '\S')
), parsed AS (
    SELECT *, if(json_valid(raw_text), raw_text, NULL)::JSON AS unit FROM units
)
SELECT * EXCLUDE (unit),
       CASE WHEN json_type(unit) = 'ARRAY' THEN json_extract(unit, '$[*]')
            WHEN unit IS NOT NULL THEN [unit] END AS items,
       len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
           AS holds_records
FROM parsed
