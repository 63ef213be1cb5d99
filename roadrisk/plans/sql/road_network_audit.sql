WITH known AS (
    FROM road_edges
    WHERE edge_u IN (SELECT node_id FROM road_nodes) AND edge_v IN (SELECT node_id FROM road_nodes)
),
junctions AS (
    SELECT node_id IN (SELECT edge_v FROM known WHERE edge_u <> edge_v) AS entered,
           node_id IN (SELECT edge_u FROM known WHERE edge_u <> edge_v) AS exited
    FROM road_nodes
)
SELECT 'unknown_end' AS finding, count(*) - (SELECT count(*) FROM known) AS item_count
FROM road_edges
UNION ALL SELECT 'loop', count(*) FROM known WHERE edge_u = edge_v
UNION ALL SELECT 'parallel', count(*) - count(DISTINCT (edge_u, edge_v)) FROM known
UNION ALL SELECT 'one_way', count(*) FROM known
          ANTI JOIN known back ON back.edge_u = known.edge_v AND back.edge_v = known.edge_u
UNION ALL SELECT 'no_length', count(*) FROM known WHERE coalesce(length_m, 0) = 0
UNION ALL SELECT 'no_class', count(*) FROM known WHERE highway[1] IS NULL
UNION ALL SELECT 'isolated', count(*) FROM junctions WHERE NOT entered AND NOT exited
UNION ALL SELECT 'no_exit', count(*) FROM junctions WHERE entered AND NOT exited
UNION ALL SELECT 'no_entry', count(*) FROM junctions WHERE exited AND NOT entered
