-- The curated table after two of its regions were reloaded.
WITH batch AS (SELECT * FROM {{curated_rows}} WHERE region IN ('EAST', 'SOUTH'))
SELECT * EXCLUDE (region), TIMESTAMP '2026-02-01' AS load_timestamp, region FROM batch
UNION ALL
SELECT * EXCLUDE (region), TIMESTAMP '2025-10-01', region
FROM {{first_curated_rows}} ANTI JOIN batch USING (region)
