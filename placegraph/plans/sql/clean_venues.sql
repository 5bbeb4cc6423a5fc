-- uses: checked_venues
SELECT unnest(arg_min(clean, record_no))
FROM checked_venues WHERE is_newest AND reason IS NULL GROUP BY id
