-- uses: matched_hops
SELECT trip_id, count(edge_key) AS edge_count, count(seq) - count(edge_key) AS unmatched_hops,
       coalesce(sum(length_m), 0) AS length_m, coalesce(avg(danger_weight), 0) AS mean_danger,
       coalesce(sum(length_m), 0) / 833e-2 AS time_s
FROM (SELECT DISTINCT trip_id FROM driven_paths) LEFT JOIN matched_hops USING (trip_id)
GROUP BY trip_id
