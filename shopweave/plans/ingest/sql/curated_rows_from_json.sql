-- The curated rows of the accepted JSON records, without the load timestamp.
WITH web_customers AS (SELECT *, [payload_id, record_no] AS record_id
                       FROM {{accepted_web_records}}),
     engagement_logs AS (
         SELECT *, line_id AS record_id, NULL AS landed_at FROM {{accepted_engagement_records}}
     )
SELECT * FROM {{curated_rows}}
