-- uses: placed_edges
SELECT edge_u, edge_v, edge_key, lat, lon, lat_idx, lon_idx FROM placed_edges
