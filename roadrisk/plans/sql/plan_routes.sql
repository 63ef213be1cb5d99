-- A label is a million times the cost plus the number of edges. Routes are read backwards, always
-- taking the lowest node whose label explains the current one.
-- uses: road_links, snap_trip_ends
WITH RECURSIVE steps AS (
    SELECT unnest(['shortest', 'safe']) AS objective, edge_u AS node, edge_v,
           CAST(unnest([length, danger]) AS HUGEINT) * 1000000 + 1 AS weight
    FROM road_links
),
best(objective, origin, node, label) USING KEY (objective, origin, node) AS (
    SELECT DISTINCT unnest(['shortest', 'safe']), origin_node, origin_node, CAST(0 AS HUGEINT)
    FROM snap_trip_ends WHERE origin_node IS NOT NULL
    UNION ALL
    SELECT objective, origin, node, offer.label
    FROM (
        SELECT objective, origin, edge_v AS node, min(label + weight) AS label
        FROM best JOIN steps USING (objective, node)
        GROUP BY objective, origin, edge_v
    ) offer
    LEFT JOIN recurring.best known USING (objective, origin, node)
    WHERE known.label IS NULL OR offer.label < known.label
),
parents AS (
    SELECT objective, origin, edge_v AS node, min(earlier.node) AS parent
    FROM best earlier
    JOIN steps USING (objective, node)
    JOIN (SELECT objective, origin, node AS edge_v, label AS total FROM best)
         USING (objective, origin, edge_v)
    WHERE label + weight = total
    GROUP BY objective, origin, edge_v
),
walk AS (
    SELECT trip_id, objective, origin, node, CAST(label % 1000000 AS INTEGER) AS seq
    FROM snap_trip_ends JOIN best ON origin = origin_node AND node = dest_node
    UNION ALL
    SELECT trip_id, objective, origin, parent, seq - 1
    FROM walk JOIN parents USING (objective, origin, node)
)
SELECT trip_id, objective, seq, node AS node_id FROM walk
