-- The twenty most engaged customers of each tier in the east.
SELECT loyalty_tier,
       row_number() OVER (PARTITION BY loyalty_tier
                          ORDER BY engagement_score DESC, customer_id)::INT
           AS tier_rank,
       customer_id, engagement_score, count(txn_id) AS txn_count,
       count(*) FILTER (is_high_value) AS high_value_count
FROM {{curated_rows}}
WHERE region = 'EAST' AND engagement_score IS NOT NULL
GROUP BY loyalty_tier, customer_id, engagement_score
QUALIFY tier_rank <= 20
