-- uses: place_sides
SELECT place_id, node_id, lat, lon
FROM (SELECT DISTINCT * FROM map_nodes)
JOIN place_sides ON south <= lat AND lat < north AND lon < from_lon + (lat - from_lat) * slope
GROUP BY ALL
HAVING count(*) % 2 = 1
