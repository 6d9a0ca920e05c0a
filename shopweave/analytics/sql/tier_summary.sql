-- Engagement and high-value buying per region and tier.
SELECT region, loyalty_tier, count(*) AS customer_count, count(engagement_score) AS scored_count,
       count(*) FILTER (buys_high) AS high_value_customers,
       avg(engagement_score) AS mean_score, median(engagement_score) AS median_score
FROM (
    SELECT region, loyalty_tier, customer_id, engagement_score, bool_or(is_high_value) AS buys_high
    FROM {{curated_rows}} GROUP BY ALL
)
GROUP BY ALL
