-- Revenue per country and month, with year to date and the year before.
WITH monthly AS (
    SELECT country, date_trunc('month', invoice_date) AS month,
           count(DISTINCT invoice_id) AS invoice_count,
           coalesce(sum(total_amount::DECIMAL(28, 2)) FILTER (quantity > 0), 0) AS gross,
           -coalesce(sum(total_amount::DECIMAL(28, 2)) FILTER (quantity < 0), 0) AS returned
    FROM {{clean_lines}} WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT now.country, strftime(now.month, '%Y-%m') AS invoice_month, now.invoice_count,
       now.gross::DOUBLE AS gross_amount, now.returned::DOUBLE AS returned_amount,
       (now.gross - now.returned)::DOUBLE AS net_amount,
       (sum(now.gross - now.returned)
           OVER (PARTITION BY now.country, year(now.month) ORDER BY now.month))::DOUBLE
           AS year_to_date,
       (past.gross - past.returned)::DOUBLE AS net_year_before
FROM monthly AS now LEFT JOIN monthly AS past
  ON now.country IS NOT DISTINCT FROM past.country AND past.month = now.month - INTERVAL 1 YEAR
