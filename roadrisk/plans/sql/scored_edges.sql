-- The placed edges with their danger.
-- uses: placed_edges, detect_hotspots
SELECT placed_edges.*, coalesce(cell_danger_score, 5e-2) + 1e-9 AS danger_weight,
       cell_danger_score IS NOT NULL AS in_hotspot
FROM placed_edges LEFT JOIN detect_hotspots USING (lat_idx, lon_idx)
