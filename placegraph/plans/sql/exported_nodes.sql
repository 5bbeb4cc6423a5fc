-- uses: exported_records
SELECT *, if(json_type(record, 'id') = 'VARCHAR', record ->> 'id', NULL) AS id
FROM exported_records WHERE kind = 'node'
