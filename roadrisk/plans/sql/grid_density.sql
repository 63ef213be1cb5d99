-- uses: valid_reports
SELECT lat_idx, lon_idx, count(*) AS report_count, avg(severity) AS avg_severity
FROM valid_reports
GROUP BY ALL
