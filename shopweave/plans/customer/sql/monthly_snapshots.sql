-- Each customer's figures over the records delivered before the first of each month.
WITH days AS (
    SELECT range::DATE AS day FROM range(DATE '2025-02-01', DATE '2026-03-01', INTERVAL 1 MONTH)
), web_customers AS (
    SELECT * REPLACE (day || customer_id AS customer_id)
    FROM main.web_customers JOIN days ON pulled_at < day
), engagement_logs AS (
    SELECT * REPLACE (day || customer_id AS customer_id)
    FROM main.engagement_logs JOIN days ON landed_at < day
)
SELECT customer_id[:10]::DATE AS snapshot_date, customer_id[11:] AS customer_id,
       loyalty_tier, loyalty_points, total_sessions, engagement_score,
       count(txn_id) AS txn_count,
       count(txn_id) FILTER (txn_status = 'refunded') AS refunded_count,
       count(txn_id) FILTER (is_high_value) AS high_value_count
FROM {{curated_rows}}
GROUP BY ALL
