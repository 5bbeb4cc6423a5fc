-- uses: clean_shows, distances
WITH per_venue AS (
    SELECT town_id, id, cases.kind, radius_m, count(poi_id) AS in_range,
        (SELECT count(*) FROM clean_shows WHERE venue_id = cases.id) AS shows
    FROM (
        SELECT *, unnest([100, 250, 500, 1000]) AS radius_m
        FROM (SELECT *, unnest(['parking', 'bike_station', 'bus_stop']) AS kind FROM clean_venues)
    ) cases
    LEFT JOIN distances d ON d.venue_id = id AND d.kind = cases.kind AND distance_m <= radius_m
    GROUP BY town_id, id, cases.kind, radius_m
)
SELECT town_id, kind, radius_m, count(*) AS venues, sum(in_range)::BIGINT AS pairs,
    count(*) FILTER (in_range > 0) AS covered_venues,
    sum(if(in_range = 0, shows, 0))::BIGINT AS uncovered_shows
FROM per_venue GROUP BY ALL
