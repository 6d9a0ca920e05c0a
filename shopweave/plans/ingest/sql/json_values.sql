-- Every non-null value below a record, with the record's place in its unit, its path and kind.
SELECT source, source_id, unit_no, place, node.type AS kind, node.atom AS atom,
       regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path
FROM (SELECT *, generate_subscripts(items, 1) AS place, unnest(items) AS item
      FROM {{json_units}} WHERE holds_records),
     json_tree(item) AS node
WHERE node.fullkey <> '$' AND node.type <> 'NULL'
