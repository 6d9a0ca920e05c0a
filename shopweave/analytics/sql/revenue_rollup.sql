-- Revenue per currency by region, month and category, with subtotals.
SELECT (3 - grouping(region) - grouping(txn_month) - grouping(txn_category))::INT AS depth,
       txn_currency, region, txn_month, txn_category, count(*) AS txn_count,
       count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (txn_amount > 5000) AS high_value_count,
       round(coalesce(sum(amount) FILTER (txn_status = 'completed'), 0), 2)::DOUBLE
           AS completed_amount,
       round(coalesce(sum(amount) FILTER (txn_status = 'refunded'), 0), 2)::DOUBLE
           AS refunded_amount
FROM (
    SELECT *, strftime(txn_date, '%Y-%m') AS txn_month,
           txn_amount::VARCHAR::DECIMAL(38, 10) AS amount
    FROM {{current_transactions}} WHERE txn_id IS NOT NULL
)
GROUP BY txn_currency, ROLLUP (region, txn_month, txn_category)
