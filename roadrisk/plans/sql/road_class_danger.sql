-- uses: scored_edges
SELECT highway, count(*) AS edge_count, count(*) FILTER (in_hotspot) AS hotspot_edges,
       sum(length_m) / 1000 AS road_km, avg(danger_weight) AS mean_danger,
       sum(danger_weight * length_m) / nullif(sum(length_m), 0) AS length_weighted_danger
FROM scored_edges
GROUP BY ALL
