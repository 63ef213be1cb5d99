"""Ordering and ranking operators that stay parallel regardless of table or group size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.joins import skewed_join
from roadrisk.sources.scratch import materialize, materialize_with_metric

ROWS_PER_TASK = 2_000_000

# A 32-bit sequence number splits into 2**16 blocks of 2**16 values, which bounds the window sizes.
_BLOCK_BITS = 16

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_next_row(df: DataFrame, key: str, lead_cols: Sequence[str]) -> DataFrame:
    """Add a `next` struct with the `lead_cols` of the next row per `key`, ordered by `seq`.

    Duplicate rows are removed, and the last row of each key is dropped because it has no successor.
    Long sequences are split into blocks that are processed in parallel, each with a copy of the
    first row of the following block.
    """
    df = df.withColumn("block", F.shiftright("seq", _BLOCK_BITS))
    boundary_rows = (
        df.groupBy(key, "block")
        .agg(
            F.min("seq").alias("seq"),
            *[F.min_by(name, "seq").alias(name) for name in lead_cols],
        )
        .withColumn(
            "block", F.lag("block").over(Window.partitionBy(key).orderBy("block"))
        )
        .filter(F.isnotnull("block"))
    )
    block_window = Window.partitionBy(key, "block").orderBy("seq")
    return (
        df.distinct()
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("next", F.lead(F.struct(*lead_cols)).over(block_window))
        .filter(F.isnotnull("next"))
        .drop("block")
    )


def with_running_totals(
    df: DataFrame, key: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each named amount per `key`, ordered by `seq`.

    Long sequences are summed in parallel blocks, each offset by the total of the preceding blocks.
    """
    df = df.withColumns({**amounts, "block": F.shiftright("seq", _BLOCK_BITS)})
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df.groupBy(key, "block")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .withColumns({name: F.sum(name).over(preceding_window) for name in amounts})
        .dropna(how="all", subset=list(amounts))
    )
    block_window = Window.partitionBy(key, "block").orderBy(F.asc_nulls_first("seq"))
    return (
        df.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(block_window) for name in amounts})
        .filter(F.isnotnull("seq"))
        .drop("block")
    )


def with_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    Range partitions are numbered in parallel and offset by the sizes of the preceding partitions.
    Tied rows stay in the same partition, so `order_by` should end with a unique column.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("range", F.shiftright(output_col, _ROW_BITS))
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per partition, so this table stays small regardless of the input size.
    offsets = (
        numbered.groupBy("range")
        .count()
        .select(
            "range",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("offset"),
        )
    )
    rank = F.col("offset") + row_index_in_partition(F.col(output_col)) + 1
    ranked = numbered.join(F.broadcast(offsets), "range").withColumn(output_col, rank)
    return ranked.drop("range", "offset")


def with_rank_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
    max_rows: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number per group, using a window unless a group is too large for one task.

    The input is read twice unless `max_rows`, a known upper bound on the row count, fits one task.
    """
    oversized_groups = (
        df.groupBy(*group_cols).count().filter(F.col("count") > rows_per_task)
    )
    if max_rows <= rows_per_task or oversized_groups.isEmpty():
        group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(output_col, F.row_number().over(group_window))
    ranked = with_rank(df, [*map(F.col, group_cols), *order_by], output_col)
    group_offsets = ranked.groupBy(*group_cols).agg(
        (F.min(output_col) - 1).alias("before")
    )
    rank = (F.col(output_col) - F.col("before")).cast("int")
    return skewed_join(ranked, group_offsets, group_cols).select(
        *df.columns, rank.alias(output_col)
    )


def take_top_n(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the first `limit` rows under a total order. Intended for limits in the thousands.

    A plain `orderBy(...).limit(n)` sends the top n rows of every partition to one task. This
    repeatedly reduces the per-partition top rows into fewer partitions until they fit in one task.
    """
    rows_per_task = max(rows_per_task, 4 * limit)
    is_within_limit = row_index_in_partition(F.monotonically_increasing_id()) < limit
    while True:
        candidates = df.sortWithinPartitions(*order_by).filter(is_within_limit)
        df, row_count = materialize_with_metric(candidates, F.count("*"))
        if row_count <= rows_per_task:
            return df.orderBy(*order_by).limit(limit)
        df = df.repartition(math.ceil(row_count / rows_per_task))


def filter_lowest_buckets(df: DataFrame, bucket: Column, limit: int) -> DataFrame:
    """Keep just enough of the lowest buckets to reach `limit` rows, or all rows if there are fewer.

    `bucket` is a coarse, non-null sort key with at most a few million distinct values. Counting
    rows per bucket gives an exact cutoff, so only the rows up to it need to be sorted.
    """
    cumulative_count = F.sum("count").over(Window.orderBy("band"))
    bucket_counts = (
        df.groupBy(bucket.alias("band")).count().withColumn("so_far", cumulative_count)
    )
    cutoff = (
        bucket_counts.filter(F.col("so_far") >= limit).agg(F.min("band")).first()[0]
    )
    return df if cutoff is None else df.filter(bucket <= cutoff)


def compute_exact_median(
    df: DataFrame, key: str, value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Compute the median of `value_col` per `key` by rank, so that no task holds a whole group."""
    order_by = [F.col(key), F.col(value_col), F.col(id_col)]
    ranked = with_rank(df.select(order_by), order_by, "rank")
    midpoints = ranked.groupBy(key).agg(
        (F.min("rank") + F.max("rank")).alias("twice_middle")
    )
    return (
        skewed_join(ranked, midpoints, [key])
        .filter(F.abs(F.col("rank") * 2 - F.col("twice_middle")) <= 1)
        .groupBy(key)
        .agg(F.avg(value_col).alias(output_col))
    )


def row_index_in_partition(row_id: Column) -> Column:
    """Extract the row index within its partition from a `monotonically_increasing_id` value."""
    return row_id.bitwiseAND(2**_ROW_BITS - 1)
