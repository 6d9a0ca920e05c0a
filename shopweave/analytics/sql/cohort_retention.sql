-- The share of each signup cohort that completes a purchase in each later month.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(try_cast(signup_date AS DATE))) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM web_customers
    WHERE customer_id IS NOT NULL AND try_cast(signup_date AS DATE)::VARCHAR = signup_date
    GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, txn_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM {{current_transactions}} JOIN cohorts USING (customer_id)
WHERE txn_status = 'completed' AND txn_date >= cohort
GROUP BY cohort_month, month_offset, cohort_size
