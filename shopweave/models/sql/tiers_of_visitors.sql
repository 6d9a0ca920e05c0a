-- The curated tier of every customer with sessions.
SELECT DISTINCT customer_id, loyalty_tier FROM {{curated_rows}} WHERE total_sessions > 0
