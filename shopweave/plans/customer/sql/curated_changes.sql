-- The keys that were added or changed since the first load, and in which columns.
WITH before AS {{first_curated_rows}}, after AS {{curated_rows}},
paired AS (
    SELECT after.customer_id, after.txn_id, before.customer_id IS NULL AS added,
           to_json(before) AS was, to_json(after) AS now
    FROM after LEFT JOIN before
      ON after.customer_id = before.customer_id AND after.txn_id IS NOT DISTINCT FROM before.txn_id
)
SELECT customer_id, txn_id, if(added, 'added', 'changed') AS change_type,
       CASE WHEN NOT added THEN array_to_string(list_sort(list_filter(
           json_keys(now), lambda field: json_extract(now, field) <> json_extract(was, field)
       )), ',') END AS changed_columns
FROM paired
WHERE added OR was <> now
