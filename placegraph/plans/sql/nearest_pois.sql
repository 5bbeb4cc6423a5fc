-- uses: distances
SELECT venue_id, kind,
    row_number() OVER (PARTITION BY venue_id, kind ORDER BY round(distance_m, 3), poi_id)::INTEGER
        AS rank,
    poi_id, distance_m
FROM distances WHERE kind <> 'venue'
QUALIFY rank <= 3
