-- Requests as reports. Those of the portal's own table have no page_id.
-- uses: page_requests
SELECT page_id, report_id, lat, lon, severity, damage_type, source, timestamp
FROM (
    SELECT page_id, latitude, longitude,
           service_request_number AS report_id,
           TRY_CAST(latitude AS DOUBLE) AS lat,
           TRY_CAST(longitude AS DOUBLE) AS lon,
           CASE status WHEN 'Open - Dup' THEN 2 WHEN 'Closed' THEN 4 ELSE 3 END AS severity,
           'D40' AS damage_type,
           'city_311' AS source,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN strftime(try_strptime(creation_date[:19], '%Y-%m-%dT%H:%M:%S'),
                              '%Y-%m-%d %H:%M:%S') END AS timestamp
    FROM (FROM service_requests UNION ALL BY NAME FROM page_requests)
)
WHERE report_id <> '' AND isfinite(lat) AND isfinite(lon)
  AND regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
