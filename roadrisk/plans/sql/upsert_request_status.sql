-- uses: page_requests
SELECT service_request_number, creation_date, status, latitude, longitude,
       min(fetched_at) OVER (PARTITION BY service_request_number) AS first_seen,
       fetched_at AS last_seen
FROM page_requests
WHERE service_request_number <> ''
QUALIFY row_number() OVER (
    PARTITION BY service_request_number ORDER BY fetched_at DESC, page_id DESC, position DESC
) = 1
