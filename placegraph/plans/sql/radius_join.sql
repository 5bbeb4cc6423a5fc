-- uses: distances
SELECT *, distance_m / 80 AS walk_minutes FROM distances WHERE kind <> 'venue' AND distance_m <= 500
