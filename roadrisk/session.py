"""Spark session configuration and helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect only performance and output readability, not results.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `conf`.

    If `master` is omitted, it is taken from `spark-submit` or the cluster defaults.
    """
    builder = SparkSession.builder.appName("roadrisk")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of streaming state partitions, which cannot be coalesced later.

    Uses `spark.sql.shuffle.partitions` if explicitly set. Otherwise uses the default parallelism,
    raised to at least the default shuffle partition count on a cluster.
    """
    conf_key = "spark.sql.shuffle.partitions"
    parallelism = spark.sparkContext.defaultParallelism
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    return (
        parallelism
        if is_local(spark)
        else max(parallelism, int(spark.conf.get(conf_key)))
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool to improve core utilisation.

    The steps inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
