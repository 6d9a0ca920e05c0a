-- The rows and customers in each stage of the customer job.
WITH curated AS {{curated_rows}}, stages AS (
    SELECT 'web_raw' AS stage, list(customer_id) AS ids FROM web_customers
    UNION ALL SELECT 'engagement_raw', list(customer_id) FROM engagement_logs
    UNION ALL SELECT 'web_flat', list(customer_id) FROM {{flat_transactions}}
    UNION ALL SELECT 'engagement_rollup', list(customer_id) FROM {{loyalty_state_rollup}}
    UNION ALL SELECT 'stitched', list(customer_id) FROM {{stitched_rows}}
    UNION ALL SELECT 'curated', list(customer_id) FROM curated
    UNION ALL SELECT 'table', list(customer_id) FROM curated
)
SELECT stage, coalesce(len(ids), 0) AS row_count,
       coalesce(len(list_distinct(ids)), 0) AS customer_count,
       coalesce(len(ids) - list_count(ids), 0) AS null_id_rows
FROM stages
