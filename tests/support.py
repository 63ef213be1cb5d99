"""Helpers for building test tables and comparing results."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from roadrisk import schemas
from roadrisk.plans.statements import load_statement

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIMESTAMP = pa.timestamp("us")
_NODE_FIELDS = {"node_id": _LONG, "lat": _DOUBLE, "lon": _DOUBLE}
_FILE_SCHEMAS = {
    "service_requests": dict.fromkeys(schemas.REQUEST_COLUMNS, _TEXT),
    "request_pages": {
        "page_id": _LONG,
        "fetched_at": _TIMESTAMP,
        "http_status": _INT,
        "body": _TEXT,
    },
    "raw_reports": dict(
        zip(schemas.REPORT_COLUMNS, [_TEXT, _DOUBLE, _DOUBLE, _INT] + [_TEXT] * 3)
    ),
    "report_lines": {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT},
    "road_nodes": _NODE_FIELDS,
    "road_edges": {
        **dict(zip(schemas.EDGE_KEY, [_LONG, _LONG, _INT])),
        "length_m": _DOUBLE,
        "highway": pa.list_(_TEXT),
    },
    "trips": {
        "trip_id": _LONG,
        **dict.fromkeys(["origin_lat", "origin_lon", "dest_lat", "dest_lon"], _DOUBLE),
    },
    "driven_paths": {
        "trip_id": _LONG,
        "seq": _INT,
        "node_id": _LONG,
        "passed_at": _TIMESTAMP,
    },
    "map_nodes": _NODE_FIELDS,
    "way_nodes": {
        **{"way_id": _LONG, "seq": _INT, "node_id": _LONG},
        **dict.fromkeys(["highway", "oneway", "access"], _TEXT),
    },
    "place_boundaries": {
        "place_id": _LONG,
        "place_name": _TEXT,
        "ring": pa.list_(pa.struct({"lat": _DOUBLE, "lon": _DOUBLE})),
    },
}


def runs_job(job):
    """Mark a test so that its `run` fixture holds the result of running `job` on `data_dir`."""
    return pytest.mark.job.with_args(job)


def write_tables(data_dir, tables):
    """Write the input tables as Parquet files from lists of tuples. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, columns in _FILE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def count_parquet_rows(directory):
    """Count the rows in all Parquet files under a directory, recursively."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def connect_duckdb(data_dir, **overrides):
    """Return a DuckDB connection with the input tables as views, or as the Arrow tables in `overrides`."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        if name in overrides:
            connection.from_arrow(overrides[name]).create(name)
        else:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_statement(data_dir, name, **overrides):
    """Run one of the library's SQL statements in DuckDB and return an Arrow table."""
    return run_query(data_dir, load_statement(name), **overrides)


def run_statement_for_year(data_dir, name, year_predicate):
    """Like `run_statement`, but only on raw reports whose year satisfies a predicate such as '< 2024'."""
    filter_sql = f"FROM ({load_statement('checked_reports')}) WHERE year(reported_at) {year_predicate}"
    return run_statement(
        data_dir,
        name,
        raw_reports=run_query(data_dir, filter_sql).select(schemas.REPORT_COLUMNS),
    )


def run_query(data_dir, sql, **overrides):
    """Run a SQL query on the input tables in DuckDB and return an Arrow table."""
    return connect_duckdb(data_dir, **overrides).sql(sql).to_arrow_table()


def rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples, with naive UTC timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [_normalize_value(row) for row in result]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two results are equal as multisets, within a floating-point tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = (
        sorted(rows(result), key=_sort_key) for result in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return type(a) is type(b) and a == b
