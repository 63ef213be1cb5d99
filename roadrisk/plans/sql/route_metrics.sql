-- uses: route_totals
SELECT * EXCLUDE (node_ids) FROM route_totals
