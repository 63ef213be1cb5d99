-- uses: cell_stats, detect_hotspots
WITH neighbours AS (
    SELECT lat_idx, lon_idx, lat_idx + north AS near_lat, lon_idx + east AS near_lon
    FROM (SELECT *, unnest([-1, 0, 1]) AS east
          FROM (SELECT *, unnest([-1, 0, 1]) AS north FROM cell_stats))
),
counted AS (
    SELECT n.*, coalesce(c.report_count, 0) AS reports
    FROM neighbours n LEFT JOIN cell_stats c ON c.lat_idx = near_lat AND c.lon_idx = near_lon
),
area AS (
    SELECT avg(reports) AS mean,
           stddev_pop(reports) * sqrt(9 * (count(*) - 9) / (count(*) - 1)) AS error
    FROM (SELECT DISTINCT near_lat, near_lon, reports FROM counted)
),
blocks AS (
    SELECT lat_idx, lon_idx, CAST(sum(reports) AS BIGINT) AS block_reports,
           (sum(reports) - (SELECT 9 * mean FROM area))
               / (SELECT nullif(error, 0) FROM area) AS z_score
    FROM counted
    GROUP BY lat_idx, lon_idx
)
SELECT lat_idx, lon_idx, cell_stats.report_count, block_reports, z_score,
       coalesce(z_score >= 1.96, false) AS significant, cell_danger_score IS NOT NULL AS is_hotspot
FROM cell_stats
JOIN blocks USING (lat_idx, lon_idx)
LEFT JOIN detect_hotspots USING (lat_idx, lon_idx)
