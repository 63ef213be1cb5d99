-- uses: valid_reports
WITH winners AS (
    SELECT *, year(reported_at) AS report_year
    FROM valid_reports
    WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fine_lat_idx, fine_lon_idx, year(reported_at)
        ORDER BY severity DESC, report_id, lat, lon
    ) = 1
),
scored AS (
    SELECT lat_idx, lon_idx, report_year,
           round(6e-1 * (count(*) / max(count(*)) OVER (PARTITION BY report_year))
                 + 4e-1 * (avg(severity) / 5), 6) AS cell_danger_score
    FROM winners
    GROUP BY lat_idx, lon_idx, report_year
    HAVING count(*) >= 3 AND avg(severity) >= 2
)
SELECT lat_idx, lon_idx, CAST(report_year AS INTEGER) AS report_year,
       cell_danger_score, previous_score,
       CASE WHEN previous_score IS NULL THEN 'new'
            WHEN cell_danger_score IS NULL THEN 'cleared' ELSE 'persisting' END AS trend
FROM scored
FULL JOIN (
    SELECT lat_idx, lon_idx, report_year + 1 AS report_year, cell_danger_score AS previous_score
    FROM scored
) USING (lat_idx, lon_idx, report_year)
WHERE report_year <= (SELECT max(report_year) FROM winners)
