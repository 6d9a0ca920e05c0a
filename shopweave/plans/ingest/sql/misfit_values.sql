-- The values that do not fit the declared type of their field.
SELECT * FROM {{json_values}} JOIN {{declared_paths}} USING (source, path)
WHERE NOT CASE data_type
    WHEN 'struct' THEN kind = 'OBJECT'
    WHEN 'array' THEN kind = 'ARRAY'
    WHEN 'boolean' THEN kind = 'BOOLEAN'
    WHEN 'bigint' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(atom AS BIGINT) IS NOT NULL
    WHEN 'double' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ELSE kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') END
