-- Daily sessions and daily and weekly active customers per device type and system.
WITH sessions AS (SELECT * FROM {{delivered_sessions}} WHERE day IS NOT NULL), daily AS (
    SELECT day AS session_date, device_type, device_os, count(session_id) AS total_sessions,
           coalesce(sum(session_duration_sec), 0)::BIGINT AS total_engagement_sec,
           avg(pages_viewed_count) AS avg_pages_per_session,
           count(DISTINCT customer_id) AS active_customers
    FROM sessions GROUP BY ALL
)
SELECT daily.*, count(DISTINCT customer_id) AS active_customers_7d
FROM daily JOIN sessions
  ON daily.device_type IS NOT DISTINCT FROM sessions.device_type
 AND daily.device_os IS NOT DISTINCT FROM sessions.device_os
 AND day BETWEEN daily.session_date - 6 AND daily.session_date
GROUP BY ALL
