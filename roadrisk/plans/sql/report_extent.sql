-- uses: ingest_service_requests
SELECT count(*) AS report_count, min(timestamp) AS first_time, max(timestamp) AS last_time,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM ingest_service_requests
