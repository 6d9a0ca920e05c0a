-- Every delivered session with its place in the order of delivery and its day if that is valid.
SELECT customer_id, visit.session_id AS session_id,
       visit.device.type AS device_type, visit.device.os AS device_os,
       visit.duration_sec AS session_duration_sec,
       len(visit.pages_viewed)::INT AS pages_viewed_count, visit.date AS session_date,
       loyalty.tier AS loyalty_tier, loyalty.points AS loyalty_points,
       visit.pages_viewed AS pages, landed_at, record_id, position,
       CASE WHEN regexp_full_match(visit.date, '\d{4}-\d\d-\d\d')
            THEN try_cast(visit.date AS DATE) END AS day
FROM (
    SELECT *, sessions[position] AS visit
    FROM (
        SELECT *, unnest(if(len(sessions) > 0, range(1, len(sessions) + 1), [NULL])) AS position
        FROM engagement_logs
    )
)
