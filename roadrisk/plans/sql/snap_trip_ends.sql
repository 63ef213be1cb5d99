WITH ends AS (
    SELECT trip_id, 'origin' AS side, origin_lat AS lat, origin_lon AS lon FROM trips
    UNION ALL SELECT trip_id, 'dest', dest_lat, dest_lon FROM trips
),
nearest AS (
    SELECT trip_id, side, (
        SELECT min({
            distance: 2 * 6371009 * asin(sqrt(least(1, sin(radians(n.lat - e.lat) / 2) ** 2
                + cos(radians(n.lat)) * cos(radians(e.lat))
                  * sin(radians(n.lon - e.lon) / 2) ** 2))),
            node: node_id
        })
        FROM road_nodes n
    ) AS best
    FROM (FROM ends WHERE abs(lat) <= 90 AND abs(lon) <= 180) e
)
SELECT trips.trip_id, o.best.node AS origin_node, o.best.distance AS origin_distance_m,
       d.best.node AS dest_node, d.best.distance AS dest_distance_m
FROM trips
LEFT JOIN nearest o ON o.trip_id = trips.trip_id AND o.side = 'origin'
LEFT JOIN nearest d ON d.trip_id = trips.trip_id AND d.side = 'dest'
