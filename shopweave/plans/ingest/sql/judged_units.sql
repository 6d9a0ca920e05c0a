-- Every unit with the reason for which it is rejected, or null.
WITH misfits AS (
    SELECT DISTINCT source, source_id, unit_no, true AS has_misfit FROM {{misfit_values}}
)
SELECT *, CASE WHEN items IS NULL THEN 'not_json'
               WHEN NOT holds_records THEN 'not_record'
               WHEN has_misfit THEN 'wrong_type' END AS reason
FROM {{json_units}} LEFT JOIN misfits USING (source, source_id, unit_no)
