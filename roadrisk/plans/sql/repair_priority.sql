-- uses: matched_hops, detect_hotspots
SELECT *, CAST(passages * CAST(cell_danger_score AS DECIMAL(9, 6)) AS DOUBLE) AS exposure,
       row_number() OVER (
           ORDER BY passages * CAST(cell_danger_score AS DECIMAL(9, 6)) DESC,
                    cell_danger_score DESC, lat_idx, lon_idx
       ) AS repair_rank
FROM (
    SELECT lat_idx, lon_idx, cell_danger_score, count(trip_id) AS passages,
           count(DISTINCT trip_id) AS trip_count
    FROM detect_hotspots LEFT JOIN matched_hops USING (lat_idx, lon_idx)
    GROUP BY ALL
)
