-- uses: portal_reports
SELECT * EXCLUDE (page_id) FROM portal_reports WHERE page_id IS NULL
