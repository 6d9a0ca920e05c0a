-- Each customer's engagement over a trailing three months.
WITH monthly AS (
    SELECT customer_id, date_trunc('month', day) AS month, count(session_id) AS sessions,
           sum(session_duration_sec) AS seconds, sum(pages_viewed_count) AS views,
           count(pages_viewed_count) AS lists
    FROM {{delivered_sessions}} WHERE day IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT customer_id, now.month, sum(past.sessions) AS sessions,
           coalesce(sum(past.seconds), 0) AS seconds, sum(past.views) AS views,
           nullif(sum(past.lists), 0) AS lists
    FROM monthly AS now JOIN monthly AS past USING (customer_id)
    WHERE date_diff('month', past.month, now.month) BETWEEN 0 AND 2
    GROUP BY ALL
), scored AS (
    SELECT customer_id, strftime(month, '%Y-%m') AS session_month,
           sessions::BIGINT AS total_sessions, seconds::BIGINT AS total_engagement_sec,
           (sign(seconds)
               * ((abs(seconds) * (views + lists) * 200 // (60 * lists) + 1) // 2))::DOUBLE
               / 100 AS engagement_score
    FROM totals
)
SELECT *,
       lag(engagement_score) OVER (PARTITION BY customer_id ORDER BY session_month)
           AS previous_score
FROM scored
