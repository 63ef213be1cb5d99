-- The reports that pass every rule, with their site and their cell.
-- uses: checked_reports
SELECT *,
       CAST(floor(lat / 5e-5) AS BIGINT) AS fine_lat_idx,
       CAST(floor(lon / 5e-5) AS BIGINT) AS fine_lon_idx,
       CAST(floor(lat / 1e-3) AS BIGINT) AS lat_idx,
       CAST(floor(lon / 1e-3) AS BIGINT) AS lon_idx
FROM checked_reports
WHERE failed_rule IS NULL
