-- The tables of a newly set up warehouse.
SELECT 'raw_webapi_transactions' AS table_name, true AS is_external, 'json' AS file_format,
       NULL AS partition_column, 7 AS column_count, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(len(transactions)), 0)::BIGINT AS element_count
FROM {{accepted_web_records}}
UNION ALL
SELECT 'raw_hdfs_engagement', true, 'json', NULL, 3, count(*), count(DISTINCT customer_id),
       coalesce(sum(len(sessions)), 0)::BIGINT
FROM {{accepted_engagement_records}}
UNION ALL
SELECT 'customer_360_curated', false, 'parquet', 'region', 22, 0, 0, 0
