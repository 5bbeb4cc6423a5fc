-- uses: first_and_last_pairs
WITH model (dataset, label, edge_type, properties) AS (
    VALUES
        ('shows', 'Event', 'EVENT_AT_VENUE', [
            'title', 'category', 'date_start', 'date_end', 'price_min', 'price_max',
            'pmr_accessible']),
        ('venues', 'Venue', NULL, ['name', 'address', 'lat', 'lon', 'capacity', 'pmr_accessible']),
        ('parkings', 'Parking', 'VENUE_NEAR_PARKING',
            ['name', 'lat', 'lon', 'capacity', 'hourly_rate', 'open_24h']),
        ('bike_stations', 'BikeStation', 'VENUE_NEAR_BIKE_STATION',
            ['name', 'lat', 'lon', 'available_bikes', 'capacity']),
        ('bus_stops', 'BusStop', 'VENUE_NEAR_BUS_STOP',
            ['name', 'lat', 'lon', 'lines', 'pmr_accessible'])
), documents AS (
    SELECT dataset, id,
        max(doc::VARCHAR) FILTER (side = 'old') AS before,
        max(doc::VARCHAR) FILTER (side = 'new') AS after
    FROM first_and_last_records GROUP BY ALL
), nodes AS (
    SELECT label, before, after, [
        [
            json_extract(replace(before, '"lines":null', '"lines":[]'), property)::VARCHAR,
            json_extract(replace(after, '"lines":null', '"lines":[]'), property)::VARCHAR
        ]
        FOR property IN properties
    ] AS versions
    FROM documents JOIN model USING (dataset)
), edges AS (
    SELECT side, dataset, venue_id AS from_id, poi_id AS to_id, true AS linked
    FROM first_and_last_pairs
    UNION ALL
    SELECT side, dataset, id, doc ->> 'venue_id', EXISTS (
        FROM first_and_last_records node
        WHERE node.id = (s.doc ->> 'venue_id') AND node.side IN ('old', s.side)
    )
    FROM first_and_last_records s WHERE dataset = 'shows' AND (doc ->> 'venue_id') <> ''
), outcomes (store, dataset, submitted, was_stored, is_stored, changed) AS (
    SELECT 'documents', dataset, after IS NOT NULL, before IS NOT NULL, true, before <> after
    FROM documents
    UNION ALL
    SELECT 'graph_nodes', label, after IS NOT NULL, before IS NOT NULL, true,
        len([v FOR v IN versions IF v[2] <> 'null' AND v[2] IS DISTINCT FROM v[1]]) > 0
    FROM nodes
    UNION ALL
    SELECT 'graph_edges', edge_type, bool_or(side = 'new'), bool_or(linked AND side = 'old'),
        bool_or(linked), false
    FROM edges JOIN model USING (dataset) GROUP BY edge_type, from_id, to_id
    UNION ALL
    SELECT unnest(['documents', 'graph_nodes', 'graph_edges']), unnest([dataset, label, edge_type]),
        false, false, false, false
    FROM model
)
SELECT store, dataset,
    count(*) FILTER (submitted) AS submitted,
    count(*) FILTER (is_stored AND NOT was_stored) AS inserted,
    count(*) FILTER (was_stored AND changed) AS modified,
    count(*) FILTER (is_stored) AS stored
FROM outcomes WHERE dataset IS NOT NULL GROUP BY store, dataset
