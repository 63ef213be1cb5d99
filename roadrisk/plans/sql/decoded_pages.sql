-- Every page with its outcome and, if it is good, its objects.
SELECT page_id, fetched_at, outcome, CASE WHEN outcome = 'ok' THEN items END AS objects
FROM (
    SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                   WHEN json_type(document) = 'ARRAY'
                        AND len(list_filter(items, lambda item: json_type(item) = 'OBJECT'))
                            = len(items) THEN 'ok'
                   ELSE 'malformed' END AS outcome
    FROM (
        SELECT *, json_extract(document, '$[*]') AS items
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM request_pages)
    )
)
