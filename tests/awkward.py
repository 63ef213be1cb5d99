"""A small synthetic test dataset with deliberately malformed rows and edge cases.

Its towns are on the equator and prime meridian, across longitude ±180 and near the pole.
"""

import json
import math
import random
from datetime import datetime, timedelta

from roadrisk.schemas import REPORT_COLUMNS, REQUEST_COLUMNS

BLOCK_SIZE_DEG = 0.001
TOWNS = [(-0.0047, -0.0043, 10), (51.2003, 179.9973, 6), (89.9903, 20.0004, 4)]

_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2021-02-30 10:00:00",
    "2021-03-09T11:05:13",
    "2021-3-9 11:05:13",
    "2021-03-09 11:05:13\n",
    " 2021-03-09 11:05:13",
    "2021-03-09 11:61:00",
]
_SOURCES = [
    "app",
    "App",
    "phone",
    "web, kiosk",
    'say "hi"',
    "two\nlines",
    "back\\",
    "é",
    "",
    None,
]


def generate_tables():
    """Generate all input tables as lists of tuples, keyed by table name."""
    rng = random.Random(7)
    nodes, edges, lattices = _generate_roads(rng)
    map_nodes, way_nodes = _generate_map_extract(rng)
    return {
        "service_requests": _generate_requests(rng, 400),
        "request_pages": _generate_pages(rng),
        "raw_reports": _generate_reports(rng, 1500),
        "report_lines": _generate_lines(rng),
        "road_nodes": nodes,
        "road_edges": edges,
        "trips": _generate_trips(rng, nodes),
        "driven_paths": _generate_positions(rng, edges, lattices)
        + _generate_sparse_positions(lattices),
        "map_nodes": map_nodes,
        "way_nodes": way_nodes,
        "place_boundaries": _generate_places(rng),
    }


def _wrap_longitude(lon):
    return round((lon + 180) % 360 - 180, 7)


def _random_location(rng):
    lat, lon, size = rng.choices(TOWNS, [6, 2, 1])[0]
    lat_offset, lon_offset = (
        rng.uniform(-0.3, size - 0.7) * BLOCK_SIZE_DEG for _ in range(2)
    )
    return round(lat + lat_offset, 7), _wrap_longitude(lon + lon_offset)


def _random_defect_location(rng):
    lat, lon = _random_location(random.Random(rng.randrange(45)))
    stddev = rng.choice([0, 0.00003, 0.0003])
    return round(lat + rng.gauss(0, stddev), 6), _wrap_longitude(
        lon + rng.gauss(0, stddev)
    )


def _random_timestamp(rng):
    # The second timestamp falls in the spring DST gap of many time zones.
    start = rng.choice(
        [datetime(2020, 3, 1), datetime(2021, 3, 14, 2, 30), datetime(2023, 12, 30)]
    )
    return start + timedelta(
        hours=rng.choice([0, 0, 5, 24, 48, 72, 97]), seconds=rng.randrange(2)
    )


def _generate_reports(rng, count):
    reports = [
        (
            f"R{rng.randrange(count)}",
            *_random_defect_location(rng),
            rng.choice([1, 1, 2, 3, 4, 5]),
            rng.choice(["D40", "D40", "D20", "d40", "D40 ", "", None]),
            rng.choice(_SOURCES),
            (
                str(_random_timestamp(rng))
                if rng.random() < 0.85
                else rng.choice(_MALFORMED_TIMESTAMPS)
            ),
        )
        for _ in range(count)
    ]
    defaults = ("D40", "app", "2022-05-05 05:05:05")
    for lat, lon in [
        (90.0, 0.0),
        (90.0, 77.0),
        (89.99999, -170.0),
        (-90.0, 180.0),
        (0.0, 180.0),
    ]:
        reports += [
            ("limit", lat, lon, 3, *defaults),
            ("twin", lat, -lon, 4, *defaults),
        ]
    for invalid_coord in (None, math.nan, math.inf, -math.inf, 180.0001):
        reports += [
            ("lat", invalid_coord, 0.0, 9, *defaults),
            ("lon", 0.0, invalid_coord, 0, *defaults),
        ]
    reports += [
        ("grade", 1.0, 1.0, severity, *defaults) for severity in (None, -1, 0, 6)
    ]
    reports += [
        (report_id, 2.0, 2.0, 3, *defaults)
        for report_id in (None, "", " ", "\n", '"', "#1", "a\r\nb")
    ]
    reports += [
        ("tie", 3.0, 3.0, 3, "D40", "app", timestamp)
        for timestamp in (*_MALFORMED_TIMESTAMPS, defaults[2])
    ]
    reports += [
        (f"B{i}", 41.846, 12.0001 + i * 0.0001, 4, None, "app", None) for i in range(4)
    ]
    return reports + rng.sample(reports, count // 10)


def _generate_requests(rng, count):
    def format_coordinate(value):
        variants = [f"{value:.6f}"] * 20 + [f" {value} ", f"{value:e}", f"{value:+.5f}"]
        return rng.choice(
            variants + [None, "", "N/A", "NaN", "Infinity", "1,5", "1e999", "1d", "999"]
        )

    def random_created_date():
        timestamp = _random_timestamp(rng).isoformat()
        variants = [f"{timestamp}.000"] * 5 + [
            timestamp,
            f"{timestamp}.9999",
            f"{timestamp}Z",
            f"{timestamp}.",
        ]
        return rng.choice(variants + [None, "unknown", "2021-02-29T00:00:00.000"])

    return [
        (
            rng.choice([f"SR{rng.randrange(150)}"] * 12 + [None, "", " ", 'a,"b"\\']),
            random_created_date(),
            rng.choice(
                ["Open", "Open - Dup", "Closed", "closed", "Open-Dup", "Closed ", None]
            ),
            *map(format_coordinate, _random_defect_location(rng)),
        )
        for _ in range(count)
    ]


def _generate_pages(rng):
    def random_body():
        records = [
            dict(zip(REQUEST_COLUMNS, row))
            for row in _generate_requests(rng, rng.randrange(1, 30))
        ]
        for record in records:
            record.pop(rng.choice([*REQUEST_COLUMNS, *[None] * 20]), None)
            record["location"] = {
                "latitude": "1.0",
                "longitude": "1.0",
                "note": 'a ] " é }',
            }
        return json.dumps(records + records[:2])

    malformed = [
        None,
        "",
        "<html></html>",
        '{"error": true}',
        "null",
        "[1]",
        "[null]",
        "[[]]",
    ]
    malformed += [
        random_body()[:-9],
        random_body() + " x",
        random_body() + "]",
        random_body() + random_body(),
        "[{'status': 'Open'}]",
    ]
    responses = [(200, random_body()) for _ in range(20)] + [
        (200, body) for body in malformed
    ]
    responses += [
        (200, "[]"),
        (200, "[{}]"),
        (200, f" \n{random_body()}\n"),
        (500, random_body()),
        (504, None),
    ]
    responses += responses[:3]
    return [
        (page_id * 3, _random_timestamp(rng), *response)
        for page_id, response in enumerate(responses)
    ]


def _generate_lines(rng):
    def to_csv_line(report):
        fields = ["" if value is None else str(value) for value in report[:4]]
        source = rng.choice(["app", '"web, kiosk"', " app", '""'])
        fields += [report[4] or "", source, str(_random_timestamp(rng))]
        return ",".join([*fields, "extra"][: rng.choice([7] * 8 + [1, 3, 4, 8])])

    lines = [to_csv_line(report) for report in _generate_reports(rng, 300)[:300]]
    lines += [
        "",
        "  ",
        "a,abc,1,3",
        "b,NaN,1,3",
        "c,1,1,3.0",
        "d,1,1,30000000000",
        ",,,,,,",
    ]
    lines += [
        "e,1e1,-2.5E-1,+3",
        "#f,5,5,5",
        'g,6,6,3,D40,"a, b",never' + ",x" * 21_000,
    ]
    header = ",".join(REPORT_COLUMNS)
    files = {"a.csv": [header, *lines[:40]], "b.csv": [header, *lines[40:], header]}
    file_lines = [
        (file_name, line) for file_name, content in files.items() for line in content
    ]
    return [(line_id, *entry) for line_id, entry in enumerate(file_lines)]


def _generate_lattices(rng, spacing):
    ids = iter(rng.sample(range(-(2**40), 2**62, 977), 5000))
    return ids, [
        {
            (row, column): (
                next(ids),
                lat + row * spacing,
                _wrap_longitude(lon + column * spacing),
            )
            for row in range(round(size * BLOCK_SIZE_DEG / spacing))
            for column in range(round(size * BLOCK_SIZE_DEG / spacing))
        }
        for lat, lon, size in TOWNS
    ]


def _generate_roads(rng):
    ids, lattices = _generate_lattices(rng, BLOCK_SIZE_DEG)
    nodes = [node for lattice in lattices for node in lattice.values()]
    streets = []
    for lattice in lattices:
        for (row, column), (u, _, _) in lattice.items():
            for neighbour in {(row + 1, column), (row, column + 1)} & lattice.keys():
                v = lattice[neighbour][0]
                # Use few distinct lengths so that many routes tie on distance.
                length = rng.choice([100.0] * 12 + [110.25, 140.0004, 0.0, None])
                two_way = [(u, v, length), (v, u, length)]
                streets += rng.choice(
                    [two_way] * 12
                    + [two_way[:1], two_way[1:], two_way + [(u, v, 90.0)]]
                )
    corner, centre, distant = (lattices[0][cell] for cell in [(0, 0), (5, 5), (9, 8)])
    sink, source, isolated, colocated, island_a, island_b = (
        next(ids) for _ in range(6)
    )
    nodes += [
        (sink, -0.006, 0.0),
        (source, 0.0, -0.006),
        (isolated, 0.007, 0.0),
        (colocated, *centre[1:]),
    ]
    nodes += [(island_a, 0.002, 0.007), (island_b, 0.003, 0.007)]
    streets += [
        (corner[0], sink, 50.0),
        (source, corner[0], 50.0),
        (colocated, centre[0], 0.0),
    ]
    streets += [
        (island_a, island_b, 5.0),
        (island_b, island_a, 5.0),
        (corner[0], distant[0], 1499.4),
    ]
    streets += [
        (centre[0], 1, 5.0),
        (2, centre[0], 5.0),
        (isolated, isolated, 3.0),
        (isolated, isolated, None),
    ]
    streets += [(node[0], node[0], 8.0) for node in rng.sample(nodes, 20)]
    road_classes = [
        ["residential"],
        ["primary", "secondary"],
        ["Primary"],
        [],
        None,
        [None, "primary"],
    ]
    edge_keys, edges = {}, []
    for u, v, length in streets:
        edge_keys[u, v] = edge_keys.get((u, v), -1) + 1
        edges.append((u, v, edge_keys[u, v], length, rng.choice(road_classes)))
    return nodes, edges, lattices


def _generate_trips(rng, nodes):
    depot = (0.0011, 0.0012)
    od_pairs = [
        (
            rng.choice([depot, _random_location(rng), _random_location(rng)]),
            _random_location(rng),
        )
        for _ in range(150)
    ]
    edge_cases = [
        (None, 0.0),
        (0.0, math.nan),
        (90.1, 0.0),
        (0.0, -180.5),
        (math.inf, 0.0),
    ]
    edge_cases += [
        (-80.0, 10.0),
        (51.2031, -180.0),
        (51.0, -170.0),
        (-51.2, 3.0),
        depot,
    ]
    for location in edge_cases + [node[1:] for node in nodes[-6:]]:
        od_pairs += [(depot, location), (location, depot)]
    return [
        (trip_id, *origin, *dest)
        for trip_id, (origin, dest) in enumerate(od_pairs + od_pairs[:5], -3)
    ]


def _generate_positions(rng, edges, lattices):
    successors = {}
    for u, v, *_ in edges:
        successors.setdefault(u, []).append(v)
    positions = []
    for trip_id in range(70):
        node = rng.choice(list(rng.choice(lattices).values()))[0]
        seq = rng.choice([0, 0, -5, 65_530])
        timestamp = _random_timestamp(rng)
        for _ in range(rng.choice([1, 2, 6, 12])):
            positions.append((trip_id, seq, node, rng.choice([timestamp] * 9 + [None])))
            node = rng.choice(successors.get(node, [node]) * 12 + [node, 1])
            seq += rng.choice([1] * 10 + [2, 200_000])
            timestamp += timedelta(seconds=rng.choice([0, 11.5, 14, 20, 400]))
    positions += [(99, 2**31 - 2, 1, None), (99, 2**31 - 1, 3, None)]
    positions += rng.sample(positions, 30)
    return rng.sample(positions, len(positions))


def _generate_sparse_positions(lattices):
    sampled_nodes = [
        node for lattice in lattices for node in list(lattice.values())[::23]
    ]
    return [(100, 50_000 * i, node[0], None) for i, node in enumerate(sampled_nodes)]


def _generate_map_extract(rng):
    ids, lattices = _generate_lattices(rng, BLOCK_SIZE_DEG / 2)
    map_nodes = [
        (
            node_id,
            lat + rng.uniform(0, 1e-4),
            _wrap_longitude(lon + rng.uniform(0, 1e-4)),
        )
        for lattice in lattices
        for node_id, lat, lon in lattice.values()
    ]
    ways = []
    for lattice in lattices:
        size = math.isqrt(len(lattice))
        for line in range(0, size, 3):
            for street in (
                [(line, i) for i in range(size)],
                [(i, line) for i in range(size)],
            ):
                split_index = rng.randrange(1, size - 1)
                node_ids = [lattice[cell][0] for cell in street]
                ways += [node_ids[: split_index + 1], node_ids[split_index:]]
    ways += [
        ways[0],
        ways[5][:1],
        ways[7][:1] * 2 + ways[7][1:],
        [ways[9][0], 1, ways[2][0]],
    ]
    highway_tags = (
        ["residential"] * 6 + ["primary"] * 3 + ["Footway", "footway", "service", None]
    )
    oneway_tags = [None] * 9 + [
        "no",
        "yes",
        "true",
        "1",
        "-1",
        "reverse",
        "alternating",
        "Yes",
    ]
    access_tags = [None] * 12 + ["yes", "private"]
    tagged_ways = [
        (way, *map(rng.choice, (highway_tags, oneway_tags, access_tags)))
        for way in ways
    ]
    for ring_index, oneway in enumerate([None, "yes"]):
        ring = [
            (next(ids), 0.02 + ring_index * 0.01 + i * 1e-4, 0.02 + i * i * 1e-4)
            for i in range(5)
        ]
        map_nodes += ring
        tagged_ways.append(
            ([node[0] for node in ring + ring[:1]], "residential", oneway, None)
        )
    way_nodes = [
        (way_id, index * stride, node_id, *tags)
        for way_id, (way, *tags) in enumerate(tagged_ways)
        for stride in [rng.choice([1, 3, 40_000])]
        for index, node_id in enumerate(way)
    ]
    way_nodes += rng.sample(way_nodes, 40)
    return map_nodes + rng.sample(map_nodes, 40), rng.sample(way_nodes, len(way_nodes))


def _generate_places(rng):
    def random_polygon(lat, lon, radius, num_vertices):
        angles = [math.tau * i / num_vertices for i in range(num_vertices)]
        polar_coords = [(angle, radius * rng.uniform(0.6, 1)) for angle in angles]
        return [
            (lat + r * math.sin(theta), lon + r * math.cos(theta))
            for theta, r in polar_coords
        ]

    district = random_polygon(0.002, 0.002, 0.004, 300)
    self_intersecting = [
        (-0.00511, -0.00523),
        (0.00517, 0.00509),
        (-0.00503, 0.00531),
        (0.00521, -0.005),
    ]
    rings = [
        ("Équateur", random_polygon(0.0, 0.0, 0.012, 9)),
        ("North", district[::-1] + district[-1:]),
        ("North", self_intersecting),
        (None, [(51.19, 179.99), (51.19, 180.0), (51.21, 180.0), (51.21, 179.99)]),
        ("Pole", [(89.98, 19.0), (89.98, 21.0), (90.0, 20.00107)]),
        ("Rings", [(0.015, 0.015), (0.015, 0.04), (0.04, 0.04), (0.04, 0.015)]),
        ("Continent", random_polygon(10.0, 10.0, 60.0, 40)),
        ("Nowhere", random_polygon(-30.0, -130.0, 0.01, 5)),
        ("Dot", [(5.0, 5.0)] * 3),
    ]
    return [(place_id, name, ring) for place_id, (name, ring) in enumerate(rings)]
