-- Session figures per customer and loyalty state.
SELECT customer_id, loyalty_tier, loyalty_points,
       count(session_id) AS total_sessions,
       sum(session_duration_sec)::BIGINT AS total_engagement_sec,
       avg(pages_viewed_count) AS avg_pages_per_session
FROM {{delivered_sessions}}
GROUP BY ALL
