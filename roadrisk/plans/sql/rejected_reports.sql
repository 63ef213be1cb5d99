-- uses: checked_reports
SELECT * EXCLUDE (reported_at) FROM checked_reports WHERE failed_rule IS NOT NULL
