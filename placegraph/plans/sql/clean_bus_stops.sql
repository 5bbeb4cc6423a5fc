-- uses: checked_bus_stops
SELECT unnest(arg_min(clean, record_no))
FROM checked_bus_stops WHERE is_newest AND reason IS NULL GROUP BY id
