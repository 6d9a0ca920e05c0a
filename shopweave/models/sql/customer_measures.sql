-- The five measures by which customers are segmented.
SELECT customer_id, count(txn_id) AS txn_count, count(*) FILTER (is_high_value) AS high_value_count,
       total_sessions, total_engagement_sec, avg_pages_per_session
FROM {{curated_rows}}
GROUP BY ALL
