-- The edges with known ends, with their midpoint and its cell.
SELECT *, CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx, CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx
FROM (
    SELECT edge_u, edge_v, edge_key, coalesce(length_m, 0) AS length_m,
           coalesce(highway[1], 'unclassified') AS highway,
           (u.lat + v.lat) / 2 AS lat, (u.lon + v.lon) / 2 AS lon
    FROM road_edges
    JOIN road_nodes u ON u.node_id = edge_u
    JOIN road_nodes v ON v.node_id = edge_v
)
