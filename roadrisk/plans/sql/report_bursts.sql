-- uses: valid_reports
SELECT lat_idx, lon_idx, min(reported_at) AS first_time, max(reported_at) AS last_time,
       count(DISTINCT report_id) AS distinct_reports, max(severity) AS max_severity
FROM (
    SELECT *, count(*) FILTER (gap > 86400)
                  OVER (PARTITION BY lat_idx, lon_idx ORDER BY reported_at) AS burst
    FROM (
        SELECT *, epoch(reported_at) - lag(epoch(reported_at))
                      OVER (PARTITION BY lat_idx, lon_idx ORDER BY reported_at) AS gap
        FROM valid_reports WHERE reported_at IS NOT NULL
    )
)
GROUP BY lat_idx, lon_idx, burst
HAVING distinct_reports >= 3
