-- Lines, returns and net revenue per country and hour.
SELECT country, date_trunc('hour', invoice_date) AS hour_start, count(*) AS line_count,
       count(*) FILTER (quantity < 0) AS return_count,
       sum(total_amount::DECIMAL(28, 2))::DOUBLE AS net_amount
FROM {{clean_lines}} WHERE invoice_date IS NOT NULL GROUP BY ALL
