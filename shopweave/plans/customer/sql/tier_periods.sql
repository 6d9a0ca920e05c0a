-- Each unbroken run of a loyalty tier, with its validity period.
WITH states AS (
    SELECT customer_id, try_cast(loyalty.last_updated AS DATE) AS day,
           loyalty.tier AS tier, loyalty.points AS points
    FROM engagement_logs
    WHERE customer_id IS NOT NULL AND tier IS NOT NULL AND day IS NOT NULL
      AND regexp_full_match(loyalty.last_updated, '\d{4}-\d\d-\d\d')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, day ORDER BY points DESC NULLS LAST, tier DESC
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day)
              - row_number() OVER (PARTITION BY customer_id, tier ORDER BY day) AS island
    FROM states
), periods AS (
    SELECT customer_id, tier, min(day) AS valid_from, last(points ORDER BY day) AS last_points
    FROM islands GROUP BY customer_id, tier, island
)
SELECT customer_id, valid_from, lead(valid_from) OVER in_order AS valid_to, tier AS loyalty_tier,
       lag(tier) OVER in_order AS previous_tier, last_points, valid_to IS NULL AS is_current
FROM periods
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
