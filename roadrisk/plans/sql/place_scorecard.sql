-- uses: place_sides, site_winners, scored_edges
WITH items AS (
    SELECT row_number() OVER () AS item, *
    FROM (
        SELECT lat, lon, 1 AS reports, 0e0 AS length_m, false AS in_hotspot FROM site_winners
        UNION ALL SELECT lat, lon, 0, length_m, in_hotspot FROM scored_edges
    )
),
inside AS (
    SELECT place_id, item, reports, length_m, in_hotspot
    FROM items
    JOIN place_sides ON south <= lat AND lat < north AND lon < from_lon + (lat - from_lat) * slope
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT place_id, CAST(coalesce(sum(reports), 0) AS BIGINT) AS report_count,
       coalesce(sum(length_m), 0) / 1000 AS road_km,
       coalesce(sum(length_m) FILTER (in_hotspot), 0) / 1000 AS hotspot_km,
       hotspot_km / nullif(road_km, 0) AS hotspot_share,
       report_count / nullif(road_km, 0) AS reports_per_km
FROM place_boundaries LEFT JOIN inside USING (place_id)
GROUP BY place_id
