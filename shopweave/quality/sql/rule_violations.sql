-- Each record with each rule that it breaks.
WITH web AS (SELECT DISTINCT ON (record_id) * FROM web_customers),
logs AS (SELECT DISTINCT ON (record_id) * FROM engagement_logs),
checks AS (
    SELECT 'web' AS source, record_id, unnest([
        if(coalesce(customer_id, '') = '', 'missing_customer_id', NULL),
        if(coalesce(region, '') = '', 'missing_region', NULL),
        if(try_cast(signup_date AS DATE)::VARCHAR = signup_date, NULL, 'bad_signup_date')
    ]) AS rule
    FROM web
    UNION ALL
    SELECT 'web', record_id, unnest([
        if(coalesce(txn.txn_id, '') = '', 'missing_txn_id', NULL),
        if(txn.amount >= 0, NULL, 'bad_amount'),
        if(strftime(try_strptime(txn.timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
           = txn.timestamp, NULL, 'bad_timestamp')
    ])
    FROM (SELECT record_id, unnest(transactions) AS txn FROM web)
    UNION ALL
    SELECT 'engagement', record_id, unnest([
        if(coalesce(customer_id, '') = '', 'missing_customer_id', NULL),
        if(loyalty.points < 0 OR loyalty.points > 2147483647, 'bad_points', NULL)
    ])
    FROM logs
    UNION ALL
    SELECT 'engagement', record_id, unnest([
        if(coalesce(visit.session_id, '') = '', 'missing_session_id', NULL),
        if(visit.duration_sec >= 0, NULL, 'bad_duration'),
        if(try_cast(visit.date AS DATE)::VARCHAR = visit.date, NULL, 'bad_session_date')
    ])
    FROM (SELECT record_id, unnest(sessions) AS visit FROM logs)
)
SELECT source, record_id, rule, count(*)::INT AS violations
FROM checks WHERE rule IS NOT NULL GROUP BY ALL
