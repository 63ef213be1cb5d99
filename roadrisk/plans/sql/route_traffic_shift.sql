-- uses: planned_hops
SELECT edge_u, edge_v, count(*) FILTER (objective = 'shortest') AS shortest_trips,
       count(*) FILTER (objective = 'safe') AS safe_trips,
       safe_trips - shortest_trips AS trip_change
FROM planned_hops
WHERE edge_v IS NOT NULL
GROUP BY edge_u, edge_v
