-- uses: checked_parkings
SELECT unnest(arg_min(clean, record_no))
FROM checked_parkings WHERE is_newest AND reason IS NULL GROUP BY id
