SELECT DISTINCT town_id, kind, element_id, point.lat, point.lon, tags['name'] AS name,
    tags['amenity'] AS amenity
FROM (SELECT *, if(kind = 'node', struct_pack(lat, lon), center) AS point FROM map_elements)
JOIN towns ON point.lat BETWEEN lat_min AND lat_max AND point.lon BETWEEN lon_min AND lon_max
WHERE kind = 'node' AND tags['amenity'] IN ('theatre', 'arts_centre', 'cinema')
    OR kind = 'way' AND (tags['amenity'] IN ('theatre', 'arts_centre') OR tags['building'] = 'civic')
