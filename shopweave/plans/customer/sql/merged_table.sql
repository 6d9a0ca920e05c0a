-- The curated table after a merge: rows that did not change keep the stamp of the first load.
WITH before AS {{first_curated_rows}}, after AS {{curated_rows}}
SELECT * EXCLUDE (region), TIMESTAMP '2025-10-01' AS load_timestamp, region
FROM (FROM after INTERSECT FROM before)
UNION ALL
SELECT * EXCLUDE (region), TIMESTAMP '2026-02-01', region FROM (FROM after EXCEPT FROM before)
