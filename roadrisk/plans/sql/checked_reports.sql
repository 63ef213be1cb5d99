-- Every raw report with the first rule that it breaks and its parsed time.
SELECT *,
       CASE WHEN coalesce(report_id, '') = '' OR severity IS NULL
                 OR lat IS NULL OR isnan(lat) OR lon IS NULL OR isnan(lon) THEN 'incomplete'
            WHEN abs(lat) > 90 THEN 'latitude'
            WHEN abs(lon) > 180 THEN 'longitude'
            WHEN severity NOT BETWEEN 1 AND 5 THEN 'severity' END AS failed_rule,
       CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS reported_at
FROM raw_reports
