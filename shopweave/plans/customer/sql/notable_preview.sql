-- High-value transactions and those of engaged customers.
SELECT customer_id, name, region, loyalty_tier, txn_amount, engagement_score, is_high_value
FROM {{curated_rows}}
WHERE is_high_value OR engagement_score > 20
ORDER BY engagement_score DESC NULLS LAST
