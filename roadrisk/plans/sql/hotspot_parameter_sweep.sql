-- uses: site_winners
WITH sizes AS (SELECT unnest([5e-4, 1e-3, 2e-3, 5e-3]) AS cell_size),
settings AS (
    SELECT *, unnest([2, 3, 4]) AS min_severity
    FROM (SELECT *, unnest([2, 3, 5, 10]) AS min_count FROM sizes)
),
cells AS (
    SELECT cell_size, count(*) AS reports, avg(severity) AS severity
    FROM (SELECT *, unnest((SELECT list(cell_size) FROM sizes)) AS cell_size FROM site_winners)
    GROUP BY cell_size, floor(lat / cell_size), floor(lon / cell_size)
)
SELECT cell_size, min_count, min_severity, count(reports) AS occupied_cells,
       count(*) FILTER (hot) AS hotspot_cells,
       CAST(coalesce(sum(reports) FILTER (hot), 0) AS BIGINT) AS hotspot_reports
FROM (
    SELECT *, reports >= min_count AND severity >= min_severity AS hot
    FROM settings LEFT JOIN cells USING (cell_size)
)
GROUP BY ALL
