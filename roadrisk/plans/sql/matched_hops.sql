-- Every hop of a recorded path with its shortest scored edge, if there is one.
-- uses: scored_edges
SELECT *
FROM (
    SELECT trip_id, seq, node_id AS edge_u,
           lead(node_id) OVER (PARTITION BY trip_id ORDER BY seq) AS edge_v
    FROM (SELECT DISTINCT * FROM driven_paths)
    QUALIFY edge_v IS NOT NULL
)
LEFT JOIN (
    FROM scored_edges
    QUALIFY row_number() OVER (PARTITION BY edge_u, edge_v ORDER BY length_m, edge_key) = 1
) USING (edge_u, edge_v)
