-- The products of each country by net revenue, with their cumulative share.
SELECT country, product_id, net::DOUBLE AS net_amount, net_units,
       row_number() OVER best_first::INT AS product_rank,
       (sum(net) OVER best_first)::DOUBLE / (sum(net) OVER (PARTITION BY country))::DOUBLE
           AS cumulative_share
FROM (
    SELECT country, product_id, sum(total_amount::DECIMAL(28, 2)) AS net,
           sum(quantity)::BIGINT AS net_units
    FROM {{clean_lines}} WHERE product_id IS NOT NULL GROUP BY ALL
)
WHERE net > 0
WINDOW best_first AS (PARTITION BY country ORDER BY net DESC, product_id)
