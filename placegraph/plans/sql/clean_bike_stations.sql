-- uses: checked_bike_stations
SELECT unnest(arg_min(clean, record_no))
FROM checked_bike_stations WHERE is_newest AND reason IS NULL GROUP BY id
