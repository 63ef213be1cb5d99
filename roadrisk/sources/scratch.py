"""Materialize intermediate results in the shared directory set by `spark.checkpoint.dir`.

Data stored there survives executor loss.
"""

import posixpath
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from roadrisk.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="roadrisk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to compute it once for reuse and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, folders_by: str | None = None, tasks: int | None = None
) -> DataFrame:
    """Like `materialize`, but write to Parquet so the optimizer has accurate size statistics.

    Iterative algorithms need this: a checkpoint inherits its plan's size estimate, which every
    join multiplies. The output is partitioned by `folders_by`, so filters on that column benefit
    from partition pruning. The partitions are distributed across `tasks` write tasks if given,
    and otherwise rebalanced by compressed size.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    if folders_by and tasks:
        output_df = rows.repartition(tasks, folders_by)
    else:
        output_df = rows.hint("rebalance", folders_by) if folders_by else rows
    output_df.write.parquet(path, partitionBy=folders_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run `materialize` and collect an aggregate metric in the same job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def store_with(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run `materialize_to_parquet` and collect an aggregate metric in the same job."""
    observation = Observation()
    return (
        materialize_to_parquet(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )
