-- uses: detect_hotspots
SELECT CAST(tile_level AS INTEGER) AS tile_level,
       CAST(floor(lat_idx / 2 ** tile_level) AS BIGINT) AS tile_lat,
       CAST(floor(lon_idx / 2 ** tile_level) AS BIGINT) AS tile_lon,
       count(*) AS hotspot_count, CAST(sum(report_count) AS BIGINT) AS report_count,
       max(cell_danger_score) AS max_danger, avg(cell_danger_score) AS mean_danger
FROM (SELECT *, unnest(range(11)) AS tile_level FROM detect_hotspots)
GROUP BY ALL
