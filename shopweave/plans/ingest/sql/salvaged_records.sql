-- The sound web records of units that were rejected for a value of the wrong type.
WITH items AS (
    SELECT source, source_id, unit_no, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM {{judged_units}} WHERE source = 'web' AND reason = 'wrong_type'
)
SELECT source_id AS payload_id, unit_no, place::INT AS place,
       item ->> 'customer_id' AS customer_id,
       CASE WHEN json_type(item, 'transactions') = 'ARRAY'
            THEN json_array_length(item, 'transactions')::INT END AS txn_count
FROM items ANTI JOIN {{misfit_values}} USING (source, source_id, unit_no, place)
