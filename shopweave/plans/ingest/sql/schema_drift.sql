-- How often each path occurs with each JSON type, and whether it is declared that way.
SELECT source, path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences,
       CASE WHEN data_type IS NULL THEN 'unknown_field'
            WHEN json_type = CASE WHEN data_type = 'struct' THEN 'object'
                                  WHEN data_type IN ('bigint', 'double') THEN 'number'
                                  ELSE data_type END THEN 'declared'
            ELSE 'type_differs' END AS status
FROM {{json_values}} LEFT JOIN {{declared_paths}} USING (source, path)
GROUP BY source, path, json_type, data_type
