-- The sides of every ring. A ray going east from a point crosses those for which
-- south <= lat < north and lon < from_lon + (lat - from_lat) * slope.
SELECT place_id, least(a.lat, b.lat) AS south, greatest(a.lat, b.lat) AS north,
       a.lat AS from_lat, a.lon AS from_lon, (b.lon - a.lon) / (b.lat - a.lat) AS slope
FROM (SELECT place_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM place_boundaries)
WHERE a.lat <> b.lat
