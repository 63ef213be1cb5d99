-- uses: valid_reports
SELECT fine_lat_idx, fine_lon_idx, count(DISTINCT report_id) AS distinct_reports,
       count(*) AS row_count, max(severity) AS max_severity,
       min(reported_at) AS first_time, max(reported_at) AS last_time
FROM valid_reports
GROUP BY ALL
HAVING distinct_reports >= 2
