-- uses: portal_reports
SELECT * FROM portal_reports WHERE page_id IS NOT NULL
