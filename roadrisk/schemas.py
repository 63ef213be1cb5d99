"""Explicit schemas for the input tables. The library never infers schemas from text files."""

REQUEST_SCHEMA = (
    "service_request_number string, creation_date string, status string, "
    "latitude string, longitude string"
)
REQUEST_COLUMNS = [
    "service_request_number",
    "creation_date",
    "status",
    "latitude",
    "longitude",
]

REPORT_SCHEMA = (
    "report_id string, lat double, lon double, severity int, "
    "damage_type string, source string, timestamp string"
)
REPORT_COLUMNS = [
    "report_id",
    "lat",
    "lon",
    "severity",
    "damage_type",
    "source",
    "timestamp",
]

PAGE_SCHEMA = "page_id bigint, fetched_at timestamp, http_status int, body string"
LINE_SCHEMA = "line_id bigint, file_name string, line string"
NODE_SCHEMA = "node_id bigint, lat double, lon double"
EDGE_SCHEMA = (
    "edge_u bigint, edge_v bigint, edge_key int, length_m double, highway array<string>"
)
TRIP_SCHEMA = "trip_id bigint, origin_lat double, origin_lon double, dest_lat double, dest_lon double"
POSITION_SCHEMA = "trip_id bigint, seq int, node_id bigint, passed_at timestamp"
WAY_NODE_SCHEMA = "way_id bigint, seq int, node_id bigint, highway string, oneway string, access string"
PLACE_SCHEMA = (
    "place_id bigint, place_name string, ring array<struct<lat: double, lon: double>>"
)

TABLE_SCHEMAS = {
    "service_requests": REQUEST_SCHEMA,
    "request_pages": PAGE_SCHEMA,
    "raw_reports": REPORT_SCHEMA,
    "report_lines": LINE_SCHEMA,
    "road_nodes": NODE_SCHEMA,
    "road_edges": EDGE_SCHEMA,
    "trips": TRIP_SCHEMA,
    "driven_paths": POSITION_SCHEMA,
    "map_nodes": NODE_SCHEMA,
    "way_nodes": WAY_NODE_SCHEMA,
    "place_boundaries": PLACE_SCHEMA,
}
ROAD_TABLES = ("road_edges", "road_nodes")

# Key columns of the derived tables.
SITE_KEY = ["fine_lat_idx", "fine_lon_idx"]
CELL_KEY = ["lat_idx", "lon_idx"]
EDGE_ENDPOINT_COLUMNS = ["edge_u", "edge_v"]
EDGE_KEY = ["edge_u", "edge_v", "edge_key"]
