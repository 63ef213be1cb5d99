-- uses: valid_reports, site_winners
SELECT report_id, lat, lon, severity, damage_type, source, reported_at AS timestamp, is_pothole,
       CASE WHEN year(reported_at) < 2024 THEN 'kept'
            WHEN known THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM site_winners
LEFT JOIN (
    SELECT DISTINCT fine_lat_idx, fine_lon_idx, true AS known
    FROM valid_reports WHERE year(reported_at) < 2024
) USING (fine_lat_idx, fine_lon_idx)
