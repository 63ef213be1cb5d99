-- uses: snap_trip_ends, plan_routes, route_totals
SELECT trip_id, objective AS layer, seq, lat, lon, length_m, mean_danger
FROM plan_routes JOIN route_totals USING (trip_id, objective) JOIN road_nodes USING (node_id)
UNION ALL
SELECT trip_id, unnest(['origin', 'destination', 'centre']), 0,
       unnest([origin_lat, dest_lat, (origin_lat + dest_lat) / 2]),
       unnest([origin_lon, dest_lon, (origin_lon + dest_lon) / 2]), NULL, NULL
FROM trips JOIN snap_trip_ends USING (trip_id)
WHERE origin_node IS NOT NULL AND dest_node IS NOT NULL
