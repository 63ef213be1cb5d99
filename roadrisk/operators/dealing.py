"""Size partitions by row count.

Spark sizes tasks by compressed input bytes. That is a poor estimate of memory use when each row
explodes into many, because a task buffers everything it sorts, groups or writes to a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPLODED_ROWS_PER_TASK = 250_000


def estimate_num_tasks(rows: DataFrame, fanout: Column, rows_per_task: int) -> int:
    """Return the number of tasks needed if each row explodes into `fanout` rows.

    Triggers a Spark job that scans `rows`.
    """
    return math.ceil((rows.agg(F.sum(fanout)).first()[0] or 0) / rows_per_task)


def repartition_if_needed(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Repartition into at least `tasks` partitions, by `key` if given or round-robin otherwise.

    Returns `rows` unchanged if one task is enough.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, tasks), *key) if tasks > 1 else rows
