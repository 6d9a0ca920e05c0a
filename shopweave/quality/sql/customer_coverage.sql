-- Which sources know each customer id, exactly or in another case or padding.
WITH web AS (
    SELECT customer_id, count(*) AS records FROM web_customers
    WHERE customer_id IS NOT NULL GROUP BY ALL
), logs AS (
    SELECT customer_id, count(*) AS records,
           count(DISTINCT {'tier': loyalty.tier, 'points': loyalty.points}) AS states
    FROM engagement_logs WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN logs.records IS NULL THEN 'web_only'
            WHEN web.records IS NULL THEN 'engagement_only' ELSE 'both' END AS coverage,
       coalesce(web.records, 0) AS web_records, coalesce(logs.records, 0) AS engagement_records,
       coalesce(states, 0) AS loyalty_states,
       CASE WHEN logs.records IS NULL THEN count(logs.records) OVER alike > 0
            WHEN web.records IS NULL THEN count(web.records) OVER alike > 0
            ELSE false END AS near_match
FROM web FULL JOIN logs USING (customer_id)
WINDOW alike AS (PARTITION BY translate(
    trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
))
