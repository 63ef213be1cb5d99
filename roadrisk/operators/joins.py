"""Joins for skewed data, where one join key may account for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.operators.dealing import repartition_if_needed
from roadrisk.sources.scratch import materialize_to_parquet

_PARTITION_COUNT_UPPER_BOUND = 2**30
_ROWS_PER_SALT_BUCKET = 10_000
_SALT_BUCKETS_PER_TASK = 16


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A lookup table just
    aggregated by the join key violates the first condition, and a downstream aggregation the
    second. A no-op `coalesce` hides both partitionings from the planner. A small lookup table is
    still broadcast.
    """
    joined = df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), list(on), how)
    return joined.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    rows_per_bucket: int = _ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform an inner join, spreading the distinct rows of each hot key across salt buckets.

    AQE detects skew from a partition's input size, so it misses keys whose rows are small but each
    match a large amount of data in `lookup_df`.
    """
    left, right = _add_salt(df, lookup_df, on, _find_hot_keys(df, on, rows_per_bucket))
    return left.join(right, [*on, "salt"]).drop("salt")


def balanced_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    num_tasks: int,
    rows_per_task: int,
) -> DataFrame:
    """Perform an inner join with about `rows_per_task` rows per task.

    `num_tasks` is the number of tasks needed for `df` alone. AQE does not split explicitly
    repartitioned data, so the distinct rows of each hot key are spread across salt buckets here.
    Both sides are read twice unless a single task is enough.
    """
    if num_tasks <= 1:
        return df.join(lookup_df, list(on))
    num_tasks += math.ceil(lookup_df.count() / rows_per_task)
    hot_keys = materialize_to_parquet(
        _find_hot_keys(df, on, math.ceil(rows_per_task / _SALT_BUCKETS_PER_TASK))
    )
    left, right = (
        repartition_if_needed(side, num_tasks, *on, "salt")
        for side in _add_salt(df, lookup_df, on, hot_keys)
    )
    return left.join(right.hint("merge"), [*on, "salt"]).drop("salt")


def _find_hot_keys(df: DataFrame, on: Sequence[str], rows_per_bucket: int) -> DataFrame:
    num_buckets = F.ceil(F.count("*") / rows_per_bucket).alias("shares")
    return df.groupBy(*on).agg(num_buckets).filter("shares > 1")


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    left, right = (
        skewed_join(side, hot_keys, on, "left").fillna(1, ["shares"])
        for side in (df, lookup_df)
    )
    left = left.select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), "shares").alias("salt")
    )
    right = right.select(
        *lookup_df.columns, F.expr("explode(sequence(0, shares - 1)) AS salt")
    )
    return left, right
