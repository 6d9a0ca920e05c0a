-- Buying per tenth of the customers by engagement score.
WITH customers AS (
    SELECT customer_id, engagement_score AS score, count(txn_id) AS purchases,
           bool_or(is_high_value)::INT AS buys_high
    FROM {{curated_rows}} GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, customer_id) - 1 AS place,
           count(score) OVER () AS scored
    FROM customers
)
SELECT if(score IS NULL, 0, 10 * place // scored + 1)::INT AS decile, count(*) AS customer_count,
       min(score) AS min_score, max(score) AS max_score, sum(purchases)::BIGINT AS txn_count,
       avg(buys_high) AS high_value_share,
       avg(buys_high) / (SELECT nullif(avg(buys_high), 0) FROM customers) AS lift
FROM placed GROUP BY decile
