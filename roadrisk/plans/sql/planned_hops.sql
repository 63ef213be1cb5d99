-- Every node of a planned route with the link to the next one, if there is one.
-- uses: plan_routes, road_links
SELECT *
FROM (
    SELECT trip_id, objective, seq, node_id AS edge_u,
           lead(node_id) OVER (PARTITION BY trip_id, objective ORDER BY seq) AS edge_v
    FROM plan_routes
)
LEFT JOIN road_links USING (edge_u, edge_v)
