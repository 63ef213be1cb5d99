-- uses: scored_edges
SELECT edge_u, edge_v, edge_key, length_m, danger_weight, highway FROM scored_edges
