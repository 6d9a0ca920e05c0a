-- The curated rows as the declared table holds them: points beyond 32 bits are null.
SELECT * REPLACE (try_cast(loyalty_points AS INT) AS loyalty_points) FROM {{curated_rows}}
