-- uses: checked_shows
SELECT unnest(arg_min(clean, record_no))
FROM checked_shows WHERE is_newest AND reason IS NULL GROUP BY id
