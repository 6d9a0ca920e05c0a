-- Nulls, distinct values and numeric range of each curated column per region.
WITH cells AS (
    SELECT region, column_name, text,
           CASE WHEN column_name IN ('txn_amount', 'loyalty_points', 'total_sessions',
                                     'total_engagement_sec', 'avg_pages_per_session',
                                     'engagement_score')
                THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{curated_rows}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (region))))
)
SELECT region, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cells GROUP BY ALL
