-- uses: exported_nodes
WITH given AS (
    SELECT name AS label, id, key, (export_date, file_id, position) AS place,
        json_extract(record, key) AS value, json_type(value) AS json_kind,
        if(json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), value, NULL)::DOUBLE AS number
    FROM (SELECT *, unnest(json_keys(record)) AS key FROM exported_nodes WHERE id IS NOT NULL)
), latest AS (
    SELECT label, id, key,
        arg_max(value ->> '$', place) FILTER (json_kind = 'VARCHAR') AS text,
        arg_max(value = 'true', place) FILTER (json_kind = 'BOOLEAN') AS flag,
        arg_max(try_cast(number AS INTEGER), place) FILTER (number = trunc(number)) AS whole,
        arg_max(number, place) AS amount,
        arg_max(value ->> '$[*]', place) FILTER (
            json_kind = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(value, '$[*]'))
        ) AS texts
    FROM given GROUP BY label, id, key
)
SELECT label, id,
    max(text) FILTER (key = 'title') AS title,
    max(text) FILTER (key = 'category') AS category,
    max(text) FILTER (key = 'date_start') AS date_start,
    max(text) FILTER (key = 'date_end') AS date_end,
    max(amount) FILTER (key = 'price_min') AS price_min,
    max(amount) FILTER (key = 'price_max') AS price_max,
    max(flag) FILTER (key = 'pmr_accessible') AS pmr_accessible,
    max(text) FILTER (key = 'name') AS name,
    max(text) FILTER (key = 'address') AS address,
    max(amount) FILTER (key = 'lat') AS lat,
    max(amount) FILTER (key = 'lon') AS lon,
    max(whole) FILTER (key = 'capacity') AS capacity,
    max(amount) FILTER (key = 'hourly_rate') AS hourly_rate,
    max(flag) FILTER (key = 'open_24h') AS open_24h,
    max(whole) FILTER (key = 'available_bikes') AS available_bikes,
    max(texts) FILTER (key = 'lines') AS lines
FROM latest GROUP BY label, id
