-- Every record of the readable graph files, with the label or type of its file as `name`.
WITH files AS (
    SELECT *,
        regexp_extract(file_name, '^(node|edge)s_(.*)\.json$', 1) AS kind,
        regexp_extract(file_name, '^(node|edge)s_(.*)\.json$', 2) AS stem,
        json_extract(if(json_valid(body), body, NULL), '$[*]') AS records
    FROM graph_files
)
SELECT file_id, export_date, kind,
    CASE
        WHEN kind = 'edge' THEN records[1] ->> 'type'
        WHEN stem = 'events' THEN 'Event'
        WHEN stem = 'venues' THEN 'Venue'
        WHEN stem = 'parkings' THEN 'Parking'
        WHEN stem = 'bike_stations' THEN 'BikeStation'
        WHEN stem = 'bus_stops' THEN 'BusStop'
        ELSE array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stem, '\pL+|\PL+')], ''
        )
    END AS name,
    generate_subscripts(records, 1)::INTEGER AS position, unnest(records) AS record
FROM files
WHERE list_bool_and([json_type(entry) IS NOT DISTINCT FROM 'OBJECT' FOR entry IN records])
    AND (kind = 'node' OR kind = 'edge' AND json_type(records[1], 'type') = 'VARCHAR')
