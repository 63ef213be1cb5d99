-- Both routes of every trip, whether or not they exist.
-- uses: planned_hops
SELECT trip_id, objective, count(seq) > 0 AS found,
       coalesce(list(edge_u ORDER BY seq) FILTER (seq IS NOT NULL), []) AS node_ids,
       coalesce(sum(length), 0) / 1e3 AS length_m, coalesce(avg(danger), 0) / 1e9 AS mean_danger,
       count(edge_v) AS edge_count
FROM (SELECT trip_id, unnest(['shortest', 'safe']) AS objective FROM trips)
LEFT JOIN planned_hops USING (trip_id, objective)
GROUP BY trip_id, objective
