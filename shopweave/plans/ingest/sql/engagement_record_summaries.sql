-- One flat row per accepted engagement record.
SELECT file_name, customer_id, loyalty.tier AS loyalty_tier, loyalty.points AS loyalty_points,
       loyalty.last_updated AS loyalty_last_updated, len(sessions)::INT AS session_count,
       coalesce(list_sum(list_transform(sessions, lambda visit: visit.duration_sec)), 0)::BIGINT
           AS duration_sec,
       coalesce(list_sum(list_transform(sessions, lambda visit: len(visit.pages_viewed))),
                0)::BIGINT
           AS page_count
FROM {{accepted_engagement_records}}
