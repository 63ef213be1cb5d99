-- uses: cell_stats, detect_hotspots
SELECT (SELECT count(*) FROM cell_stats) AS occupied_cells,
       count(*) AS hotspot_cells,
       1e2 * count(*) / nullif((SELECT count(*) FROM cell_stats), 0) AS coverage_pct,
       max(cell_danger_score) AS max_danger,
       avg(cell_danger_score) AS mean_danger
FROM detect_hotspots
