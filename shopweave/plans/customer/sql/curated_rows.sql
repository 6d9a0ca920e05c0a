-- The curated customer table without its load timestamp.
SELECT customer_id, name, signup_date, email, city, country, txn_id, txn_amount, txn_currency,
       txn_category, txn_status, txn_timestamp, newsletter_opt_in,
       coalesce(loyalty_tier, 'unrated') AS loyalty_tier, loyalty_points,
       coalesce(total_sessions, 0) AS total_sessions,
       coalesce(total_engagement_sec, 0) AS total_engagement_sec,
       avg_pages_per_session, engagement_score, txn_amount > 5000 AS is_high_value, region
FROM {{current_transactions}} LEFT JOIN {{customer_engagement}} USING (customer_id)
