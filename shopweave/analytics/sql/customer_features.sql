-- One row per customer with engagement, purchase counts, favourite category and recency.
WITH purchases AS (SELECT * FROM {{current_transactions}} WHERE txn_id IS NOT NULL),
favourites AS (
    SELECT customer_id, first(txn_category ORDER BY times DESC, txn_category) AS top_category
    FROM (SELECT customer_id, txn_category, count(*) AS times FROM purchases GROUP BY ALL)
    WHERE txn_category IS NOT NULL GROUP BY ALL
)
SELECT customer_id, loyalty_tier, total_sessions, engagement_score, count(txn_id) AS txn_count,
       count(*) FILTER (txn_status = 'refunded') AS refunded_count,
       count(*) FILTER (txn_amount > 5000) AS high_value_count,
       count(DISTINCT txn_category) AS category_count, top_category,
       min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
       ((SELECT max(txn_date) FROM purchases) - max(txn_date))::INT AS recency_days
FROM (SELECT DISTINCT customer_id, loyalty_tier, total_sessions, engagement_score
      FROM {{curated_rows}})
LEFT JOIN purchases USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, loyalty_tier, total_sessions, engagement_score, top_category
