-- Each customer's newest loyalty state, session figures and exactly rounded score.
WITH totals AS (
    SELECT customer_id, count(session_id) AS total_sessions,
           coalesce(sum(session_duration_sec), 0) AS seconds,
           sum(pages_viewed_count) AS views, nullif(count(pages_viewed_count), 0) AS lists
    FROM {{delivered_sessions}}
    GROUP BY ALL
), newest AS (
    SELECT customer_id, loyalty FROM engagement_logs
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loyalty.last_updated DESC NULLS LAST, loyalty.points DESC NULLS LAST,
                 loyalty.tier DESC NULLS LAST
    ) = 1
)
SELECT customer_id, coalesce(loyalty.tier, 'unrated') AS loyalty_tier,
       loyalty.points AS loyalty_points, total_sessions, seconds::BIGINT AS total_engagement_sec,
       views::DOUBLE / lists AS avg_pages_per_session,
       (sign(seconds) * ((abs(seconds) * (views + lists) * 200 // (60 * lists) + 1) // 2))::DOUBLE
           / 100 AS engagement_score
FROM totals JOIN newest USING (customer_id)
