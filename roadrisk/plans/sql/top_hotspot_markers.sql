-- uses: detect_hotspots
SELECT lat_idx, lon_idx,
       CAST(row_number() OVER (ORDER BY cell_danger_score DESC, lat_idx, lon_idx) AS INTEGER)
           AS danger_rank,
       cell_danger_score, lat_cell + 5e-4 AS marker_lat, lon_cell + 5e-4 AS marker_lon,
       greatest(3, 14 * cell_danger_score) AS radius,
       'Danger: ' || round(CAST(cell_danger_score AS DECIMAL(18, 6)), 3)
           || ' | Reports: ' || report_count
           || ' | Avg sev: ' || round(CAST(avg_severity AS DECIMAL(18, 10)), 2) AS label
FROM detect_hotspots
QUALIFY danger_rank <= 300
