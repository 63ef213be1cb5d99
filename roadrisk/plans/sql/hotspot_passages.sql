-- uses: scored_edges
SELECT DISTINCT earlier.trip_id, earlier.seq, edge_u, edge_v, earlier.passed_at, danger_weight
FROM driven_paths earlier
JOIN driven_paths later
  ON later.trip_id = earlier.trip_id AND later.seq = CAST(earlier.seq AS BIGINT) + 1
JOIN scored_edges ON edge_u = earlier.node_id AND edge_v = later.node_id AND in_hotspot
