-- uses: cell_stats
SELECT *, round(6e-1 * norm_count + 4e-1 * norm_severity, 6) AS cell_danger_score
FROM (
    SELECT *, report_count / max(report_count) OVER () AS norm_count,
           avg_severity / 5 AS norm_severity
    FROM cell_stats
    WHERE report_count >= 3 AND avg_severity >= 2
)
