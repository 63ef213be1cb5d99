-- The requests on good pages.
-- uses: decoded_pages
SELECT page_id, fetched_at, position,
       object ->> 'service_request_number' AS service_request_number,
       object ->> 'creation_date' AS creation_date,
       object ->> 'status' AS status,
       object ->> 'latitude' AS latitude,
       object ->> 'longitude' AS longitude
FROM (
    SELECT page_id, fetched_at, unnest(objects) AS object,
           generate_subscripts(objects, 1) AS position
    FROM decoded_pages
)
