-- The commonest name and the median price of each product.
WITH lines AS (
    SELECT *, nullif(trim(product_name, ' '), '') AS name,
           count(name) OVER (PARTITION BY product_id, name) AS uses
    FROM {{clean_lines}} WHERE product_id IS NOT NULL
)
SELECT product_id, first(name ORDER BY uses DESC, name) AS product_name,
       count(DISTINCT name) AS name_variants,
       median(unit_price) FILTER (unit_price > 0) AS median_price, count(*) AS line_count,
       min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
FROM lines GROUP BY ALL
