-- uses: site_winners
SELECT lat_idx, lon_idx, lat_idx / 1e3 AS lat_cell, lon_idx / 1e3 AS lon_cell,
       count(*) AS report_count, avg(severity) AS avg_severity,
       CAST(sum(CAST(is_pothole AS INTEGER)) AS BIGINT) AS pothole_count
FROM site_winners
GROUP BY ALL
