SELECT * FROM service_requests
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY CASE WHEN regexp_full_match(
                  creation_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
              THEN TRY_CAST(creation_date AS TIMESTAMP) END DESC NULLS LAST,
         service_request_number NULLS LAST, creation_date NULLS LAST, status NULLS LAST,
         latitude, longitude
LIMIT 50000
