-- uses: shows_enriched, graph_nodes, graph_edges
SELECT dataset, count(id) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (
    VALUES ('shows_enriched', 'enriched'), ('nodes_events', 'Event'), ('nodes_venues', 'Venue'),
        ('nodes_parkings', 'Parking'), ('nodes_bike_stations', 'BikeStation'),
        ('nodes_bus_stops', 'BusStop'), ('edges_event_at_venue', 'EVENT_AT_VENUE'),
        ('edges_venue_near_parking', 'VENUE_NEAR_PARKING'),
        ('edges_venue_near_bike', 'VENUE_NEAR_BIKE_STATION'),
        ('edges_venue_near_bus', 'VENUE_NEAR_BUS_STOP')
) datasets (dataset, part)
LEFT JOIN (
    SELECT 'enriched' AS part, venue_id AS id FROM shows_enriched
    UNION ALL SELECT label, id FROM graph_nodes
    UNION ALL SELECT type, to_id FROM graph_edges
) USING (part)
GROUP BY dataset
