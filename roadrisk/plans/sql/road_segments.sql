-- uses: drivable_ways
WITH nodes AS (SELECT DISTINCT * FROM map_nodes),
steps AS (
    SELECT way_id, seq, a.node_id AS earlier, b.node_id AS later, highway,
           coalesce(oneway, 'no') AS oneway,
           2 * 6371009 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))
               AS length_m
    FROM (
        SELECT way_id, seq, lead(node_id) OVER (PARTITION BY way_id ORDER BY seq) AS next_id
        FROM (SELECT DISTINCT * FROM way_nodes)
    )
    JOIN drivable_ways USING (way_id, seq)
    JOIN nodes a ON a.node_id = drivable_ways.node_id
    JOIN nodes b ON b.node_id = next_id AND b.node_id <> a.node_id
)
SELECT way_id, seq, earlier AS edge_u, later AS edge_v, length_m, highway
FROM steps WHERE oneway NOT IN ('-1', 'reverse')
UNION ALL
SELECT way_id, seq, later, earlier, length_m, highway
FROM steps WHERE oneway NOT IN ('yes', 'true', '1')
