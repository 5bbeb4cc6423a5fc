-- uses: exported_nodes
SELECT *,
    (SELECT min(export_date) FROM exported_nodes WHERE id = from_id) AS from_since,
    (SELECT min(export_date) FROM exported_nodes WHERE id = to_id) AS to_since
FROM (
    SELECT file_id, position, export_date,
        if(json_type(record, 'from') = 'VARCHAR', record ->> 'from', NULL) AS from_id,
        if(json_type(record, 'to') = 'VARCHAR', record ->> 'to', NULL) AS to_id,
        name AS type
    FROM exported_records WHERE kind = 'edge'
)
