-- uses: ingest_request_pages
SELECT DISTINCT * EXCLUDE (page_id) FROM ingest_request_pages
