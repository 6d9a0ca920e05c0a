-- The rows of each partition of the retail table and their share of all rows.
SELECT country, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM {{clean_lines}}
GROUP BY country
