-- uses: matched_hops
SELECT trip_id, seq, edge_u, edge_v, edge_key, length_m, danger_weight, highway FROM matched_hops
