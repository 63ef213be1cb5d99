-- uses: decoded_pages, page_requests
SELECT page_id, outcome, count(position) AS record_count,
       count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS located_count
FROM decoded_pages LEFT JOIN page_requests USING (page_id)
GROUP BY ALL
