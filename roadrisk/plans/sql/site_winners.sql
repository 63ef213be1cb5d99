-- The most severe valid report of each site.
-- uses: valid_reports
SELECT *, damage_type = 'D40' AS is_pothole
FROM valid_reports
QUALIFY row_number() OVER (
    PARTITION BY fine_lat_idx, fine_lon_idx
    ORDER BY severity DESC, report_id, lat, lon,
             damage_type NULLS LAST, source NULLS LAST, timestamp NULLS LAST
) = 1
