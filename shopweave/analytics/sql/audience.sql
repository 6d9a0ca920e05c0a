-- The channels of engaged or high-value customers whose newest record opts in.
WITH newest AS (
    SELECT * FROM web_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pulled_at DESC, record_id DESC) = 1
), channels AS (
    SELECT customer_id, unnest(preferences.channels) AS channel, name,
           contact.email AS email, contact.phone AS phone
    FROM newest WHERE preferences.newsletter
)
SELECT DISTINCT channels.*, loyalty_tier, engagement_score
FROM channels JOIN {{curated_rows}} USING (customer_id)
WHERE channel IS NOT NULL AND (is_high_value OR engagement_score > 20)
