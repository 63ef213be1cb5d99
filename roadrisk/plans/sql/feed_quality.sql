-- uses: checked_reports
SELECT CAST(reported_at AS DATE) AS report_day, source,
       count(*) FILTER (failed_rule = 'incomplete') AS incomplete_rows,
       count(*) FILTER (failed_rule = 'latitude') AS bad_latitude_rows,
       count(*) FILTER (failed_rule = 'longitude') AS bad_longitude_rows,
       count(*) FILTER (failed_rule = 'severity') AS bad_severity_rows,
       count(*) FILTER (failed_rule IS NULL) AS valid_rows
FROM checked_reports
GROUP BY ALL
