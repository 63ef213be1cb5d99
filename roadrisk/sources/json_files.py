"""Read and write service requests as JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk import schemas
from roadrisk.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of page"

# Spark estimates the file open cost in megabytes, so each split holds only a few dozen pages.
_SPLITS_PER_TASK = 64
_MIN_TASKS_PER_CORE = 4


def write_service_requests(requests_df: DataFrame, path: str) -> None:
    """Write requests as JSON Lines, overwriting any previous export."""
    requests_df.select(schemas.REQUEST_COLUMNS).write.mode("overwrite").json(path)


def read_service_requests(
    spark: SparkSession, path: str, json_arrays: bool = False
) -> DataFrame:
    """Read the five string fields from JSON Lines, or from one array per file if `json_arrays`."""
    if json_arrays:
        return read_request_files(spark, path).select(F.inline("requests"))
    return spark.read.schema(schemas.REQUEST_SCHEMA).json(
        path, recursiveFileLookup=True
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-empty `file` under `path` with its parsed `requests` (null if malformed)."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    min_tasks = _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    files_df = files_df.coalesce(
        max(min_tasks, files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    )
    # The generator blocks predicate pushdown, which would re-parse the file for each filter.
    requests = F.explode(F.array(parse_request_array(F.col("content").cast("string"))))
    return files_df.select(F.col("path").alias("file"), requests.alias("requests"))


def parse_request_array(body: ColumnOrName) -> Column:
    """Parse `body` into requests; return null unless it is one complete JSON array of objects.

    On its own, `from_json` accepts a single object as an array and ignores text after the closing
    bracket. Wrapping the body in an outer array, followed by a sentinel, detects both cases.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(f',[{{"status":"{_END_SENTINEL}"}}]]'))
    parsed = F.from_json(
        wrapped, f"array<array<struct<{schemas.REQUEST_SCHEMA}>>>", _STRICT_JSON_OPTIONS
    )

    def extract_valid_requests(outer: Column) -> Column:
        requests = F.get(outer, 0)
        sentinel = F.get(F.get(outer, 1), 0)
        is_complete = (F.size(outer) == 2) & (sentinel["status"] == _END_SENTINEL)
        return F.when(
            is_complete & F.forall(requests, lambda request: request.isNotNull()),
            requests,
        )

    # Bind the parsed value to a lambda variable so Spark does not re-parse it for each reference.
    return F.get(F.transform(F.array(parsed), extract_valid_requests), 0)
