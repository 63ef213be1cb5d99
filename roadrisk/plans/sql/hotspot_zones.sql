-- uses: detect_hotspots
WITH RECURSIVE linked AS (
    SELECT lat_idx, lon_idx, lat_idx AS other_lat, lon_idx AS other_lon FROM detect_hotspots
    UNION
    SELECT linked.lat_idx, linked.lon_idx, next.lat_idx, next.lon_idx
    FROM (SELECT *, other_lat + unnest([-1, 0, 1]) AS near_lat FROM linked) linked
    JOIN detect_hotspots next ON next.lat_idx = near_lat AND abs(next.lon_idx - other_lon) <= 1
)
SELECT zone[1] AS zone_lat_idx, zone[2] AS zone_lon_idx, count(*) AS cell_count,
       CAST(sum(report_count) AS BIGINT) AS report_count,
       max(cell_danger_score) AS max_danger, avg(cell_danger_score) AS mean_danger
FROM (SELECT lat_idx, lon_idx, min([other_lat, other_lon]) AS zone FROM linked GROUP BY ALL)
JOIN detect_hotspots USING (lat_idx, lon_idx)
GROUP BY zone
