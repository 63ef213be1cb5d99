-- uses: compare_routes, route_totals
SELECT CAST(floor(shortest_length_m / 1000) AS BIGINT) AS band_km, count(*) AS trip_count,
       count(*) FILTER (variants > 1) AS rerouted_trips,
       avg(danger_reduction_pct) AS mean_reduction_pct,
       median(danger_reduction_pct) AS median_reduction_pct,
       avg(distance_overhead_pct) AS mean_overhead_pct, sum(time_overhead_s) / 60 AS extra_minutes
FROM compare_routes
JOIN (SELECT trip_id, count(DISTINCT node_ids) AS variants FROM route_totals GROUP BY ALL)
     USING (trip_id)
WHERE shortest_length_m > 0
GROUP BY ALL
