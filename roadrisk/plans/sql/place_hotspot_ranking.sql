-- uses: place_sides, detect_hotspots
SELECT place_id, place_name,
       CAST(row_number() OVER (
           PARTITION BY place_id ORDER BY cell_danger_score DESC, lat_idx, lon_idx
       ) AS INTEGER) AS danger_rank,
       lat_idx, lon_idx, report_count, cell_danger_score
FROM (
    SELECT place_id, lat_idx, lon_idx, report_count, cell_danger_score
    FROM (
        SELECT *, (lat_idx + 5e-1) * 1e-3 AS lat, (lon_idx + 5e-1) * 1e-3 AS lon
        FROM detect_hotspots
    )
    JOIN place_sides ON south <= lat AND lat < north AND lon < from_lon + (lat - from_lat) * slope
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
JOIN place_boundaries USING (place_id)
QUALIFY danger_rank <= 10
