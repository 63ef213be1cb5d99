-- The shortest of each set of parallel edges, in millimetres and billionths.
-- uses: scored_edges
SELECT edge_u, edge_v, CAST(round(min(length_m) * 1e3) AS BIGINT) AS length,
       CAST(round(min(danger_weight) * 1e9) AS BIGINT) AS danger, bool_or(in_hotspot) AS in_hotspot
FROM scored_edges
GROUP BY ALL
