SELECT trip_id,
       coalesce(list({lat: lat, lon: lon} ORDER BY seq) FILTER (lat IS NOT NULL), []) AS points,
       count(lat) AS point_count, count(*) - count(lat) AS unknown_nodes
FROM (SELECT DISTINCT * FROM driven_paths) LEFT JOIN road_nodes USING (node_id)
GROUP BY trip_id
