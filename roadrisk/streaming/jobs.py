"""Structured Streaming jobs.

None of the jobs uses a watermark. Reports and positions can arrive weeks late and must still be
counted, so state never expires; it is kept in persisted tables or RocksDB, not on the heap.
Micro-batches are idempotent, and no logic depends on wall-clock time.
"""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadrisk.functions.times import report_day
from roadrisk.operators import ingest
from roadrisk.operators.cleaning import with_failed_rule
from roadrisk.operators.routing.network import RoadNetwork
from roadrisk.operators.routing.routes import safe_route_answers
from roadrisk.operators.routing.trips import snap_trips
from roadrisk.operators.spatial.nearest import NodeIndex
from roadrisk.schemas import EDGE_ENDPOINT_COLUMNS, REPORT_COLUMNS
from roadrisk.session import get_state_partition_count
from roadrisk.settings import PORTAL_SOURCE
from roadrisk.sources.revised import RevisedTable
from roadrisk.sources.scratch import materialize, materialize_to_parquet
from roadrisk.sources.tables import read_stage, write_stage
from roadrisk.streaming.ledgers import Ledger

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A resumable streaming job that stores its output and checkpoint in one directory."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = str(job_dir)

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a Spark trigger, such as `processingTime="1 minute"`."""
        with _default_state_conf(stream_df.sparkSession):
            writer = self.sink(stream_df).trigger(**trigger)
            return writer.start(checkpointLocation=self.path("progress"))

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def path(self, *parts: str) -> str:
        """Return a path under the job directory."""
        return posixpath.join(self.folder, *parts)

    def _append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, which is overwritten on retry."""
        write_stage(df, self.path(table_name, f"batch={batch_id}"))


class LedgerUpdateJob(StreamJob):
    """Applies each micro-batch to a ledger. Replaying a batch after a failure is idempotent."""

    def __init__(self, spark: SparkSession, job_dir: str, ledger: Ledger) -> None:
        super().__init__(spark, job_dir)
        self._ledger = ledger

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._ledger.add(batch_df)
        )

    def result(self) -> DataFrame:
        return self._ledger.read()


class RequestIngestJob(StreamJob):
    """Ingests deduplicated reports from a stream of pages and quarantines invalid pages."""

    def __init__(
        self, spark: SparkSession, job_dir: str, source: str = PORTAL_SOURCE
    ) -> None:
        super().__init__(spark, job_dir)
        self._source = source
        self._table = RevisedTable(spark, self.path("reports"), ["report_id"])

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._ingest)

    def result(self) -> DataFrame:
        return self._table.read()

    def _ingest(self, pages_df: DataFrame, batch_id: int) -> None:
        decoded_df = materialize_to_parquet(ingest.decode_pages(pages_df))
        self._append("refused_pages", ingest.refused_pages(decoded_df), batch_id)
        reports_df = ingest.page_reports(decoded_df, self._source).select(
            REPORT_COLUMNS
        )
        self._table.upsert(reports_df.distinct(), REPORT_COLUMNS)


class FeedQualityJob(StreamJob):
    """Counts reports per day and source by the first validation rule they fail."""

    _KEY = ["report_day", "source"]
    _COUNTS = {
        "incomplete_rows": "incomplete",
        "bad_latitude_rows": "latitude",
        "bad_longitude_rows": "longitude",
        "bad_severity_rows": "severity",
        "valid_rows": None,
    }

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._table = RevisedTable(spark, self.path("counts"), self._KEY)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        failed_rule = F.col("failed_rule")
        counts = {
            name: F.count_if(failed_rule.eqNullSafe(rule))
            for name, rule in self._COUNTS.items()
        }
        totals_df = (
            with_failed_rule(stream_df)
            .withColumn("report_day", report_day())
            .groupBy(self._KEY)
            .agg(*[count.alias(name) for name, count in counts.items()])
        )
        # Update mode emits running totals rather than deltas, so the upsert is idempotent.
        writer = totals_df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df, self._KEY)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class HotspotPassageJob(StreamJob):
    """Appends an event for each pair of consecutive positions connected by a hotspot edge."""

    _KEY = ["trip_id", "seq"]

    def __init__(
        self, spark: SparkSession, job_dir: str, scored_edges_df: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        hotspot_edges_df = scored_edges_df.filter("in_hotspot").select(
            *EDGE_ENDPOINT_COLUMNS, "danger_weight"
        )
        self._edges = materialize_to_parquet(hotspot_edges_df.distinct())
        endpoints_df = self._edges.selectExpr(
            "stack(2, edge_u, 0L, edge_v, 1L) AS (node_id, offset)"
        )
        self._ends = materialize_to_parquet(endpoints_df.distinct())
        self._table = RevisedTable(spark, self.path("passages"), self._KEY)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        # A position can start the hop at its own seq and end the previous hop. It is kept in
        # state as a start or an end only if its node is that endpoint of some hotspot edge.
        endpoints_df = stream_df.join(self._ends, "node_id").withColumn(
            "seq", F.expr("seq - offset")
        )
        is_start = F.col("offset") == 0
        is_end = F.col("offset") == 1
        # Unlike a stream-stream join, an aggregation combines duplicates before the shuffle.
        hops_df = endpoints_df.groupBy(self._KEY).agg(
            F.max(F.when(is_start, F.col("node_id"))).alias("edge_u"),
            F.max(F.when(is_end, F.col("node_id"))).alias("edge_v"),
            F.max(F.when(is_start, F.col("passed_at"))).alias("passed_at"),
        )
        complete_hops_df = hops_df.dropna(subset=EDGE_ENDPOINT_COLUMNS)
        return complete_hops_df.writeStream.outputMode("update").foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._table.read()

    def _add(self, hops_df: DataFrame, _: int) -> None:
        """Upsert complete hops that match a hotspot edge, without duplicating existing ones."""
        # The batch must be fully consumed to commit its state, even if no edge can match.
        matched_df = materialize(hops_df).join(self._edges, EDGE_ENDPOINT_COLUMNS)
        seq = F.col("seq").cast("int")
        passages_df = matched_df.select(
            "trip_id", seq, *EDGE_ENDPOINT_COLUMNS, "passed_at", "danger_weight"
        )
        self._table.upsert(passages_df, self._KEY)


class TripRoutingJob(StreamJob):
    """Computes the safe route for each trip in a stream."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        network: RoadNetwork,
        node_index: NodeIndex,
    ) -> None:
        super().__init__(spark, job_dir)
        self._network = network
        self._index = node_index

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._answer)

    def result(self) -> DataFrame:
        return read_stage(self.spark, self.path("answers")).drop("batch")

    def _answer(self, trips_df: DataFrame, batch_id: int) -> None:
        routes_df = safe_route_answers(self._network, snap_trips(trips_df, self._index))
        self._append("answers", routes_df, batch_id)


@contextmanager
def _default_state_conf(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings to queries started in this context."""
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": get_state_partition_count(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
