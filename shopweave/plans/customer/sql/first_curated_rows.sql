-- The curated rows of the records delivered before the first load.
WITH web_customers AS (SELECT * FROM main.web_customers WHERE pulled_at < DATE '2025-10-01'),
     engagement_logs AS (SELECT * FROM main.engagement_logs WHERE landed_at < DATE '2025-10-01')
SELECT * FROM {{curated_rows}}
